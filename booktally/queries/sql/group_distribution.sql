SELECT *, row_number() OVER (
    PARTITION BY simulation, group_level ORDER BY position_rows DESC, group_label)::INT AS size_rank
FROM (SELECT simulation, group_level, group_label, count(*) AS position_rows FROM grouped GROUP BY ALL)
