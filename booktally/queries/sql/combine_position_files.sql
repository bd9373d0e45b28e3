SELECT simulation, trade_date, filename, rsymbol, quantity, mark, cmark, pl,
    list_sort(list_distinct(list_transform(header, lambda n: CASE
        WHEN n NOT IN ('RSymbol', 'Quantity', 'Mark', 'CMark', 'pl', 'date', 'filename')
        THEN n || '=' || fields[list_position(header, n)] END))) AS extras,
    new_industry, sector, bizsector
FROM loaded LEFT JOIN classified ON rsymbol = symbol
