SELECT simulation, min(c.trade_date) AS gap_start, max(c.trade_date) AS gap_end,
    count(*) AS missing_days
FROM book_days b
JOIN (SELECT DISTINCT trade_date FROM positions) c
    ON c.trade_date > b.previous_date AND c.trade_date < b.trade_date
GROUP BY simulation, b.trade_date
