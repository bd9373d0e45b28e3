WITH starts AS (
    SELECT *, (lag(day_no) OVER days = day_no - 1 AND lag(sign(net)) OVER days = sign(net))
        IS NOT TRUE AS is_start
    FROM holdings JOIN book_days USING (simulation, trade_date)
    WINDOW days AS (PARTITION BY simulation, rsymbol ORDER BY trade_date)
)
SELECT simulation, rsymbol, min(trade_date) AS start_date, max(trade_date) AS end_date,
    if(max(net) > 0, 'long', 'short') AS side, count(*) AS days_held, sum(pnl) AS total_pnl,
    bool_or(is_last) AS still_open
FROM (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY simulation, rsymbol ORDER BY trade_date) AS run
    FROM starts
)
GROUP BY simulation, rsymbol, run
