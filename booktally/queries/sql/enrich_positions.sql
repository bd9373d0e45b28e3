SELECT nullif(simulation, '') AS simulation, trade_date, nullif(filename, '') AS filename,
    nullif(rsymbol, '') AS rsymbol, quantity, mark, cmark, pl, nullif(note, '') AS note,
    nullif(symbol, '') AS symbol, nullif(orig_industry, '') AS orig_industry,
    nullif(new_industry, '') AS new_industry, nullif(sector_code, '') AS sector_code,
    nullif(bizsector_code, '') AS bizsector_code, sector, bizsector, exposure
FROM enriched
