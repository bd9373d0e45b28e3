SELECT comparison_id, simulation, count(*) AS own_days, count(*) FILTER (is_common) AS common_days,
    min(trade_date) FILTER (is_common) AS first_common_date,
    max(trade_date) FILTER (is_common) AS last_common_date,
    sum(if(is_common, total_pnl, 0)) AS aligned_pnl, sum(if(is_common, 0, total_pnl)) AS dropped_pnl
FROM member_days WHERE period = 'all' GROUP BY ALL
