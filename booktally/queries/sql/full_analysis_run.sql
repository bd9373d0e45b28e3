WITH
running AS (
    SELECT *, sum(pnl) OVER (PARTITION BY simulation ORDER BY trade_date) AS cumulative
    FROM (
        SELECT simulation, trade_date, coalesce(sum(pl), 0) AS pnl
        FROM loaded JOIN industry ON rsymbol = symbol GROUP BY ALL
    )
),
figures AS (
    SELECT simulation, count(*) AS days, sum(pnl) AS total_pnl,
        CASE WHEN min(pnl) < max(pnl) THEN avg(pnl) / stddev_samp(pnl) WHEN count(*) > 1 THEN 0 END
            AS sharpe_ratio,
        min(cumulative - peak) AS max_drawdown
    FROM (
        SELECT *, max(cumulative) OVER (PARTITION BY simulation ORDER BY trade_date) AS peak
        FROM running
    )
    GROUP BY ALL
),
contests AS (
    SELECT simulation,
        row_number() OVER (PARTITION BY comparison_id ORDER BY total_pnl DESC, list_order) AS place
    FROM listed JOIN figures USING (simulation)
    QUALIFY count(*) OVER (PARTITION BY comparison_id) >= 2
)
SELECT simulation, if(days IS NULL, 'no_data', 'ok') AS status,
    (SELECT count(*) FROM delivered_days d WHERE d.simulation = s.simulation) AS files_loaded,
    (SELECT count(reason) FROM owned_files o WHERE o.simulation = s.simulation) AS files_rejected,
    (SELECT count(*) FROM loaded l WHERE l.simulation = s.simulation) AS position_rows,
    coalesce(days, 0) AS trading_days, total_pnl, sharpe_ratio, max_drawdown,
    (SELECT count(*) FROM contests c WHERE c.simulation = s.simulation) AS comparisons_run,
    (SELECT count(*) FROM contests c WHERE c.simulation = s.simulation AND place = 1)
        AS comparisons_won
FROM simulations s LEFT JOIN figures USING (simulation)
