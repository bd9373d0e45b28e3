WITH
merits AS (
    SELECT comparison_id, simulation, list_order,
        unnest(['pnl', 'sharpe', 'volatility', 'win_rate', 'drawdown']) AS criterion,
        round(unnest([total_pnl, sharpe_ratio, -volatility, win_rate,
            CASE WHEN trading_days > 1 THEN max_drawdown END]), 6) AS merit
    FROM standings WHERE period = 'all'
),
scores AS (
    SELECT *, min(merit) OVER rivals AS low, max(merit) OVER rivals AS high,
        coalesce(if(merit = high, 1, (merit - low) / (high - low)) * 100, 0) AS score
    FROM merits
    WINDOW rivals AS (PARTITION BY comparison_id, criterion)
)
SELECT comparison_id, simulation, max(score) FILTER (criterion = 'pnl') AS pnl_score,
    max(score) FILTER (criterion = 'sharpe') AS sharpe_score,
    max(score) FILTER (criterion = 'volatility') AS volatility_score,
    max(score) FILTER (criterion = 'win_rate') AS win_rate_score,
    max(score) FILTER (criterion = 'drawdown') AS drawdown_score, avg(score) AS composite_score,
    row_number() OVER (
        PARTITION BY comparison_id ORDER BY round(avg(score), 6) DESC, list_order) = 1 AS recommended
FROM scores GROUP BY comparison_id, simulation, list_order
