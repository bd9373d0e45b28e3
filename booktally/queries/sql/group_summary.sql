SELECT * EXCLUDE (period) FROM group_stats WHERE period = 'all'
