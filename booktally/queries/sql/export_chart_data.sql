WITH
known AS (SELECT DISTINCT simulation, group_level, group_label FROM group_days),
weeks AS (
    SELECT simulation, group_level, group_label, date_trunc('week', trade_date) AS week,
        sum(total_pnl) AS pnl
    FROM group_days GROUP BY ALL
),
spans AS (
    SELECT simulation, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week
    FROM weeks GROUP BY simulation
),
series AS (
    SELECT simulation, group_level, group_label, 'cumulative_pnl' AS chart, sum(total_pnl)
        OVER (PARTITION BY simulation, group_level, group_label ORDER BY trade_date) AS value
    FROM group_days
    UNION ALL SELECT simulation, group_level, group_label, 'exposure', abs(total_exposure)
    FROM group_days
    UNION ALL SELECT simulation, group_level, group_label, 'weekly_pnl', coalesce(pnl, 0)
    FROM known JOIN spans USING (simulation)
    LEFT JOIN weeks USING (simulation, group_level, group_label, week)
    UNION ALL SELECT *, 'correlation', NULL FROM known
    UNION ALL SELECT simulation, group_level, a.group_label, 'correlation',
        CASE WHEN min(a.total_pnl) < max(a.total_pnl) AND min(b.total_pnl) < max(b.total_pnl)
            THEN corr(a.total_pnl, b.total_pnl) END
    FROM group_days a JOIN group_days b USING (simulation, group_level, trade_date)
    WHERE a.group_label <> b.group_label
    GROUP BY simulation, group_level, a.group_label, b.group_label
)
SELECT simulation, group_level, group_label, chart, count(value) AS points,
    min(value) AS min_value, max(value) AS max_value
FROM series GROUP BY ALL
