WITH
letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals),
judged AS (
    SELECT *, translate(trim(rsymbol, ' '), capitals, lower(capitals)) AS spelling,
        CASE WHEN received_at < max(received_at) OVER (PARTITION BY simulation, trade_date)
            THEN 'superseded' WHEN rsymbol IS NULL THEN 'no_symbol' ELSE 'kept' END AS status
    FROM clean, letters
),
spellings AS (
    SELECT translate(trim(symbol, ' '), capitals, lower(capitals)) AS spelling, min(symbol) AS mapped
    FROM industry, letters GROUP BY ALL HAVING count(DISTINCT symbol) = 1
),
named AS (
    SELECT *, CASE WHEN status = 'kept' THEN coalesce(mapped, rsymbol) END AS clean_symbol
    FROM judged LEFT JOIN spellings USING (spelling)
),
prices AS (
    SELECT clean_symbol, trade_date, mark AS price FROM named
    WHERE mark > 0 AND status = 'kept' GROUP BY clean_symbol, trade_date, mark
    QUALIFY row_number()
        OVER (PARTITION BY clean_symbol, trade_date ORDER BY count(*) DESC, mark) = 1
)
SELECT simulation, n.trade_date, received_at, rsymbol, quantity, mark, pl, status, n.clean_symbol,
    if(mark > 0 AND mark BETWEEN price / 10 AND price * 10, mark, price) AS clean_mark
FROM named n
ASOF LEFT JOIN prices p ON p.clean_symbol = n.clean_symbol AND p.trade_date <= n.trade_date
