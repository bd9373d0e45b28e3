SELECT simulation, confidence, trading_days, count(*) AS tail_days, max(total_pnl) AS value_at_risk,
    avg(total_pnl) AS expected_shortfall
FROM (
    SELECT *, count(*) OVER (PARTITION BY simulation) AS trading_days,
        row_number() OVER (PARTITION BY simulation ORDER BY total_pnl) AS place
    FROM day_totals
), (VALUES (95, 20), (99, 100)) AS t(confidence, one_in)
WHERE place <= ceil(trading_days / one_in) GROUP BY ALL
