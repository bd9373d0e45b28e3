SELECT * EXCLUDE (period) FROM drawdowns WHERE period = 'all'
