SELECT * EXCLUDE (period) FROM metrics WHERE period = 'all'
