SELECT comparison_id, metric,
    first(simulation ORDER BY merit DESC, list_order) AS best_simulation,
    first(amount ORDER BY merit DESC) AS best_value,
    first(simulation ORDER BY merit, list_order) AS worst_simulation,
    first(amount ORDER BY merit) AS worst_value
FROM (
    SELECT *, round(raw, 6) AS amount, if(metric = 'volatility', -amount, amount) AS merit
    FROM standings
    UNPIVOT (raw FOR metric IN (avg_daily_return, volatility, sharpe_ratio, max_drawdown, win_rate))
)
WHERE period = 'all' GROUP BY ALL
