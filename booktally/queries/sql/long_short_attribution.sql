SELECT simulation, year(trade_date)::INT AS trade_year, sector,
    coalesce(['short', 'flat', 'long'][sign(quantity) + 2], 'unknown') AS side,
    count(*) AS position_rows, coalesce(sum(pl), 0) AS total_pnl,
    coalesce(sum(abs(exposure)), 0) AS gross_exposure,
    coalesce(sum(pl) / nullif(sum(abs(exposure)), 0) * 100, 0) AS pnl_pct
FROM matched GROUP BY ALL
