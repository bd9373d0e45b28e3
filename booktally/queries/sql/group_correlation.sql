WITH known AS (SELECT DISTINCT simulation, group_level, group_label FROM group_days)
SELECT simulation, group_level, group_a, group_b, coalesce(days, 0) AS shared_days, correlation
FROM (
    SELECT simulation, group_level, a.group_label AS group_a, b.group_label AS group_b
    FROM known a JOIN known b USING (simulation, group_level)
)
LEFT JOIN (
    SELECT simulation, group_level, a.group_label AS group_a, b.group_label AS group_b,
        count(*) AS days,
        CASE WHEN min(a.total_pnl) < max(a.total_pnl) AND min(b.total_pnl) < max(b.total_pnl)
            THEN corr(a.total_pnl, b.total_pnl) END AS correlation
    FROM group_days a JOIN group_days b USING (simulation, group_level, trade_date) GROUP BY ALL
) USING (simulation, group_level, group_a, group_b)
