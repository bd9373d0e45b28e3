SELECT * FROM extreme_days
