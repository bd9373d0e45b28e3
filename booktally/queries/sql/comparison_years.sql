SELECT comparison_id, period::INT AS trade_year, members_present FROM selection WHERE period <> 'all'
