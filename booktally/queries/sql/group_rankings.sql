SELECT simulation, group_level, group_label,
    row_number() OVER (book ORDER BY total_pnl DESC, group_label)::INT AS pnl_rank,
    row_number() OVER (book ORDER BY round(sharpe_ratio, 6) DESC, group_label)::INT AS sharpe_rank,
    row_number() OVER (book ORDER BY round(pnl_std, 6) NULLS LAST, group_label)::INT
        AS volatility_rank
FROM group_stats WHERE period = 'all'
WINDOW book AS (PARTITION BY simulation, group_level)
