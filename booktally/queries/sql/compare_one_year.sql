SELECT * EXCLUDE (period, list_order) FROM cells WHERE period = '2024'
