SELECT simulation, trade_date, (count(*) OVER recent)::INT AS window_days,
    sum(total_pnl) OVER recent AS rolling_pnl,
    stddev_samp(total_pnl) OVER recent
        * (min(total_pnl) OVER recent < max(total_pnl) OVER recent)::INT AS volatility,
    if(volatility = 0, 0, rolling_pnl / window_days / volatility) AS sharpe_ratio,
    avg((total_pnl > 0)::INT) OVER recent * 100 AS win_rate
FROM day_totals
WINDOW recent AS (PARTITION BY simulation ORDER BY trade_date ROWS 29 PRECEDING)
