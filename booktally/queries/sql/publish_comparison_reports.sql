SELECT comparison_id, period AS report_period, group_level, group_label, simulation,
    dense_rank() OVER (PARTITION BY comparison_id, period ORDER BY list_order)::INT AS column_no,
    round_even(total_pnl, 2) AS total_pnl, round_even(sharpe_ratio, 3) AS sharpe_ratio
FROM cells
