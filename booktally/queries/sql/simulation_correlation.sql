SELECT comparison_id, simulation_a, simulation_b, pair_label, common_days, correlation, strength
FROM correlations WHERE period = 'all'
