SELECT comparison_id, simulation, trade_date, total_pnl,
    sum(total_pnl) OVER (PARTITION BY comparison_id, simulation ORDER BY trade_date)
        AS cumulative_pnl
FROM member_days WHERE period = 'all' AND is_common
