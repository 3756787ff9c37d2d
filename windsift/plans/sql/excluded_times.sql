SELECT g.gen_id, e.datetime, e.curtailed, e.constrained
FROM active_generators g
JOIN unit_exclusions e ON e.bmu_id = g.gen_name
WHERE e.bmu_id IN (SELECT bmu_id FROM curtailed_periods)
