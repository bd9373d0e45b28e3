SELECT simulation, count(*) AS trading_days, max(trade_date) AS last_date,
    sum(total_pnl) AS cumulative_pnl, max(d.cumulative_pnl) AS running_max,
    last(d.drawdown ORDER BY trade_date) AS drawdown, min(d.drawdown) AS max_drawdown,
    first(trade_date ORDER BY d.drawdown, trade_date) AS max_drawdown_date
FROM drawdowns d WHERE period = 'all' GROUP BY ALL
