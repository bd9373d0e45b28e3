SELECT simulation, group_level, trade_date, list(group_label ORDER BY group_label) AS group_labels,
    list(total_pnl ORDER BY group_label) AS pnl_cells
FROM (SELECT DISTINCT simulation, group_level, group_label FROM group_days)
JOIN (SELECT simulation, trade_date FROM day_totals) USING (simulation)
LEFT JOIN group_days USING (simulation, group_level, group_label, trade_date)
GROUP BY ALL
