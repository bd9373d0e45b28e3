WITH RECURSIVE reached(simulation, other) AS (
    SELECT DISTINCT simulation, simulation FROM day_totals
    UNION SELECT simulation, simulation_b FROM reached JOIN links ON other = simulation_a
)
SELECT simulation, min(other) AS cluster_name, count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE simulation_a = simulation) AS link_count
FROM reached GROUP BY simulation
