SELECT comparison_id, count(*) AS pair_count,
    first(pair_label ORDER BY r DESC, order_a, order_b) AS highest_pair,
    max(r) AS highest_correlation, first(pair_label ORDER BY r, order_a, order_b) AS lowest_pair,
    min(r) AS lowest_correlation, avg(r) AS avg_correlation,
    if(avg(r) > 0.5, 'similar', 'divergent') AS verdict
FROM (SELECT *, round(correlation, 9) AS r FROM correlations)
WHERE period = 'all' AND r IS NOT NULL GROUP BY ALL
