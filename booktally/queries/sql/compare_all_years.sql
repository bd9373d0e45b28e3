SELECT comparison_id, period::INT AS trade_year, simulation, total_pnl, avg_daily_return,
    volatility, sharpe_ratio, max_drawdown, win_rate, baseline, pnl_diff, pnl_pct_diff
FROM standings WHERE period <> 'all'
