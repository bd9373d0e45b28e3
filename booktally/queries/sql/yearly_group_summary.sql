SELECT simulation, period::INT AS trade_year, * EXCLUDE (simulation, period)
FROM group_stats WHERE period <> 'all'
