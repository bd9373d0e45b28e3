WITH
weeks AS (
    SELECT simulation, group_level, group_label, date_trunc('week', trade_date)::DATE + 6 AS week_end,
        sum(total_pnl) AS pnl
    FROM group_days GROUP BY ALL
),
spans AS (
    SELECT simulation,
        unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM weeks GROUP BY simulation
)
SELECT simulation, group_level, group_label, week_end, coalesce(pnl, 0) AS total_pnl
FROM (SELECT DISTINCT simulation, group_level, group_label FROM weeks)
JOIN spans USING (simulation)
LEFT JOIN weeks USING (simulation, group_level, group_label, week_end)
