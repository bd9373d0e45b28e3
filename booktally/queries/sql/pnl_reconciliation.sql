SELECT simulation, strftime(trade_date, '%Y-%m') AS year_month, sum(amount) AS file_pnl,
    sum(if(n = 0, amount, 0)) AS unmatched_pnl, sum(amount * greatest(n - 1, 0)) AS multiplied_pnl,
    sum(amount * n) AS attributed_pnl, sum(amount * greatest(n, 1)) AS combined_pnl
FROM (
    SELECT *, coalesce(pl, 0) AS amount, (SELECT count(*) FROM industry WHERE symbol = rsymbol) AS n
    FROM clean
)
GROUP BY ALL
