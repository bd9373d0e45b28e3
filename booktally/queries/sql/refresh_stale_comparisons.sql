WITH
new_totals AS (
    SELECT simulation, period, coalesce(sum(pl), 0) AS total_pnl
    FROM (
        SELECT *, unnest(['all', year(trade_date)::TEXT]) AS period
        FROM merged_history JOIN industry ON rsymbol = symbol
    )
    GROUP BY ALL
),
new_leaders AS (
    SELECT comparison_id, period, max(total_pnl) AS new_best_pnl,
        first(simulation ORDER BY total_pnl DESC, list_order) AS new_leader
    FROM (
        FROM listed JOIN new_totals USING (simulation)
        QUALIFY count(DISTINCT simulation) OVER (PARTITION BY comparison_id) >= 2
    )
    GROUP BY ALL
)
SELECT comparison_id, period AS report_period, best_simulation AS old_leader,
    best_pnl AS old_best_pnl, new_leader, new_best_pnl,
    best_simulation IS DISTINCT FROM new_leader AS leader_changed
FROM selection FULL JOIN new_leaders USING (comparison_id, period)
