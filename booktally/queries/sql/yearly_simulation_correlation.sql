SELECT comparison_id, period::INT AS trade_year, simulation_a, simulation_b, common_days,
    correlation, strength
FROM correlations WHERE period <> 'all'
