SELECT * FROM symbol_stats
