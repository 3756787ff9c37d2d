SELECT d.*
FROM drop_flatlines d
JOIN generators g ON g.gen_id = d.gen_id
ANTI JOIN unit_exclusions e ON e.bmu_id = g.gen_name AND e.datetime = d.datetime
