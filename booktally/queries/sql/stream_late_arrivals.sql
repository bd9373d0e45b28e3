SELECT date_trunc('hour', received_at) AS window_start, count(*) AS position_rows,
    count(*) FILTER (delay > 0) AS late_rows, coalesce(sum(pl) FILTER (delay > 0), 0) AS late_pnl,
    max(delay)::INT AS max_delay_days
FROM (SELECT *, received_at::DATE - trade_date AS delay FROM clean) GROUP BY ALL
