SELECT simulation, count(*) AS position_rows, count(*) - count(symbol) AS unmatched_rows,
    min(trade_date) AS first_date, max(trade_date) AS last_date, count(DISTINCT rsymbol) AS symbols,
    count(DISTINCT sector) AS sectors, count(DISTINCT bizsector) AS bizsectors
FROM enriched GROUP BY ALL
