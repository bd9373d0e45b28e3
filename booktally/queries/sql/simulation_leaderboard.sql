SELECT simulation, total_pnl,
    row_number() OVER (ORDER BY round(total_pnl, 6) DESC, simulation) AS pnl_rank,
    row_number() OVER (ORDER BY round(sharpe_ratio, 6) DESC NULLS LAST, simulation) AS sharpe_rank,
    row_number() OVER (ORDER BY round(volatility, 6) NULLS LAST, simulation) AS volatility_rank,
    row_number() OVER (ORDER BY round(win_rate, 6) DESC, simulation) AS win_rate_rank,
    row_number() OVER (ORDER BY round(max_drawdown, 6) DESC, simulation) AS drawdown_rank
FROM metrics WHERE period = 'all'
