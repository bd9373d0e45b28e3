SELECT *, row_number() OVER (PARTITION BY comparison_id, group_level
        ORDER BY round(largest_difference, 6) DESC, group_label)::INT AS spread_rank,
    spread_rank <= 3 AS is_top
FROM (
    SELECT comparison_id, group_level, group_label,
        first(simulation ORDER BY ratio DESC, list_order) AS best_simulation,
        max(ratio) AS best_value, first(simulation ORDER BY ratio, list_order) AS worst_simulation,
        min(ratio) AS worst_value, max(ratio) - min(ratio) AS largest_difference
    FROM (SELECT *, round(sharpe_ratio, 6) AS ratio FROM cells WHERE period = 'all') GROUP BY ALL
)
