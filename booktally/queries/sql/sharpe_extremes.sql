WITH placed AS (
    SELECT *, round(sharpe_ratio, 6) AS ratio,
        row_number() OVER (matrix ORDER BY ratio DESC, group_label, list_order) AS place,
        greatest(count(*) OVER matrix - 5, 0) AS above_bottom
    FROM cells WHERE period = 'all'
    WINDOW matrix AS (PARTITION BY comparison_id, group_level)
)
SELECT comparison_id, group_level, list_name, list_rank::INT AS list_rank, group_label, simulation,
    ratio AS sharpe_ratio
FROM (
    SELECT *, 'top' AS list_name, place AS list_rank FROM placed
    UNION ALL SELECT *, 'bottom', place - above_bottom FROM placed
)
WHERE list_rank BETWEEN 1 AND 5
