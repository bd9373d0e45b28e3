SELECT * EXCLUDE (gross_exposure, position_rows),
    sum(total_pnl) OVER (days ROWS UNBOUNDED PRECEDING) AS cumulative_pnl,
    sum(total_pnl) OVER (days ROWS 6 PRECEDING) AS rolling_7d_pnl,
    sum(total_pnl) OVER (days ROWS 29 PRECEDING) AS rolling_30d_pnl
FROM group_days
WINDOW days AS (PARTITION BY simulation, group_level, group_label ORDER BY trade_date)
