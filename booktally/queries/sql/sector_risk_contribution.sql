WITH sector_days AS (
    SELECT simulation, group_label AS sector, trade_date, total_pnl AS pnl
    FROM group_days WHERE group_level = 'sector'
)
SELECT simulation, sector,
    CASE WHEN min(total_pnl) < max(total_pnl)
        THEN covar_samp(coalesce(pnl, 0), total_pnl) / stddev_samp(total_pnl) END
        AS risk_contribution,
    risk_contribution / stddev_samp(total_pnl) * 100 AS risk_pct
FROM (SELECT DISTINCT simulation, sector FROM sector_days)
JOIN day_totals USING (simulation)
LEFT JOIN sector_days USING (simulation, sector, trade_date)
GROUP BY simulation, sector
