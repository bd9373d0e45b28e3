SELECT simulation, trade_date, rsymbol, quantity, mark, pl, sector, bizsector, exposure
FROM enriched QUALIFY trade_date = max(trade_date) OVER (PARTITION BY simulation)
