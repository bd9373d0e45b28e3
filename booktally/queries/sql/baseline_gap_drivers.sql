WITH
amounts AS (FROM symbol_stats WHERE sector IS NOT NULL),
gaps AS (
    SELECT comparison_id, simulation, baseline, rsymbol, sum(own) AS member_pnl,
        sum(base) AS baseline_pnl, sum(own) - sum(base) AS pnl_gap
    FROM (
        SELECT comparison_id, simulation, first_member AS baseline, rsymbol, total_pnl AS own,
            0 AS base
        FROM members JOIN amounts USING (simulation)
        UNION ALL
        SELECT comparison_id, m.simulation, first_member, rsymbol, 0, total_pnl
        FROM members m JOIN amounts a ON a.simulation = first_member
    )
    GROUP BY ALL
)
SELECT comparison_id, simulation, row_number() OVER (
        PARTITION BY comparison_id, simulation ORDER BY abs(pnl_gap) DESC, rsymbol)::INT AS gap_rank,
    baseline, rsymbol, member_pnl, baseline_pnl, pnl_gap
FROM gaps WHERE pnl_gap <> 0 QUALIFY gap_rank <= 10
