SELECT simulation, group_level, group_label, count(*) FILTER (total_pnl > 0) AS win_days,
    count(*) AS total_days, avg((total_pnl > 0)::INT) * 100 AS win_rate
FROM group_days GROUP BY ALL
