WITH
means AS (
    SELECT trade_date, coalesce(avg(move), 0) AS mean
    FROM (SELECT DISTINCT trade_date FROM positions) LEFT JOIN symbol_moves USING (trade_date)
    GROUP BY ALL
),
scenarios AS (
    SELECT simulation, b.trade_date AS book_date, d.trade_date, sum(abs(exposure)) AS gross,
        round(sum(exposure * coalesce(move, mean)), 6) AS pnl,
        coalesce(sum(abs(exposure)) FILTER (move IS NOT NULL), 0) AS covered
    FROM (FROM symbol_exposures JOIN book_days USING (simulation, trade_date) WHERE is_last) b
    CROSS JOIN means d
    LEFT JOIN symbol_moves m ON m.rsymbol = b.rsymbol AND m.trade_date = d.trade_date
    GROUP BY ALL
)
SELECT simulation, book_date, max(gross) AS gross_exposure,
    first(trade_date ORDER BY pnl, trade_date) AS worst_date, min(pnl) AS worst_pnl,
    max(pnl) FILTER (in_tail) AS value_at_risk, avg(pnl) FILTER (in_tail) AS expected_shortfall,
    avg(covered / nullif(gross, 0)) * 100 AS covered_pct
FROM (
    SELECT *, row_number() OVER (PARTITION BY simulation ORDER BY pnl)
        <= ceil(count(*) OVER (PARTITION BY simulation) / 20) AS in_tail
    FROM scenarios
)
GROUP BY ALL
