SELECT DISTINCT comparison_id, trade_date FROM member_days WHERE period = 'all' AND is_common
