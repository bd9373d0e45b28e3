SELECT simulation, trade_date, total_pnl AS old_pnl, new_pnl,
    CASE WHEN old_pnl IS NULL THEN 'added' WHEN new_pnl IS NULL THEN 'removed'
        WHEN abs(new_pnl - old_pnl) > 0.005 THEN 'restated' ELSE 'same' END AS change_type,
    coalesce(sum(new_pnl) OVER (PARTITION BY simulation ORDER BY trade_date), 0) AS cumulative_pnl
FROM day_totals
FULL JOIN (
    SELECT simulation, trade_date, coalesce(sum(pl), 0) AS new_pnl
    FROM merged_history JOIN industry ON rsymbol = symbol GROUP BY ALL
) USING (simulation, trade_date)
