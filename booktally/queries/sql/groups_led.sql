SELECT comparison_id, group_level, simulation, (count(*) FILTER (place = 1))::INT AS led_count,
    coalesce(list(group_label ORDER BY group_label) FILTER (place = 1), []) AS led_groups
FROM (
    SELECT *, row_number() OVER (PARTITION BY comparison_id, group_level, group_label
        ORDER BY total_pnl DESC, list_order) AS place
    FROM cells WHERE period = 'all'
)
GROUP BY ALL
