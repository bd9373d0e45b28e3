WITH steps AS (
    SELECT simulation, trade_date, coalesce(earlier.net, 0) AS was, coalesce(later.net, 0) AS now
    FROM holdings later
    FULL JOIN (
        SELECT d.simulation, d.trade_date, rsymbol, net FROM book_days d
        JOIN holdings h ON h.simulation = d.simulation AND h.trade_date = d.previous_date
    ) earlier USING (simulation, trade_date, rsymbol)
)
SELECT simulation, trade_date, previous_date, count(*) FILTER (was = 0) AS opened,
    count(*) FILTER (now = 0) AS closed, count(*) FILTER (was * now < 0) AS flipped,
    count(*) FILTER (was * now > 0 AND was <> now) AS resized,
    coalesce(sum(abs(now - was)), 0) AS traded_quantity
FROM book_days LEFT JOIN steps USING (simulation, trade_date)
WHERE previous_date IS NOT NULL GROUP BY ALL
