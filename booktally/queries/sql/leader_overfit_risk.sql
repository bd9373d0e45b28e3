WITH
blocked AS (
    SELECT *, count(*) OVER (PARTITION BY comparison_id, simulation) AS common_days,
        10 * (row_number() OVER (PARTITION BY comparison_id, simulation ORDER BY trade_date) - 1)
            // common_days AS block
    FROM member_days WHERE period = 'all' AND is_common
),
halves AS (
    SELECT comparison_id, common_days, list_order, split, (split >> block) & 1 AS side,
        if(min(total_pnl) < max(total_pnl), round(avg(total_pnl) / stddev_samp(total_pnl), 6), 0)
            AS sharpe
    FROM blocked, (SELECT range AS split FROM range(1024) WHERE bit_count(range) = 5)
    WHERE common_days >= 10 GROUP BY ALL
),
ranked AS (
    SELECT comparison_id, common_days, split, c.sharpe AS chosen, h.sharpe AS held_out,
        rank() OVER (PARTITION BY comparison_id, split ORDER BY h.sharpe DESC)
            > rank() OVER (PARTITION BY comparison_id, split ORDER BY h.sharpe) AS fails
    FROM halves c JOIN halves h USING (comparison_id, common_days, list_order, split)
    WHERE c.side = 1 AND h.side = 0
    QUALIFY row_number()
        OVER (PARTITION BY comparison_id, split ORDER BY c.sharpe DESC, list_order) = 1
)
SELECT comparison_id, common_days, 100 * avg(fails::INT) AS overfit_pct,
    avg(chosen) AS chosen_sharpe, avg(held_out) AS held_out_sharpe
FROM ranked GROUP BY ALL
