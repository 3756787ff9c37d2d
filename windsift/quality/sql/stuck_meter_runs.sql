SELECT r.*
FROM meter_runs r
LEFT JOIN farms g ON g.gen_id = r.gen_id
WHERE r.n_readings >= 2 AND r.gen_mw IS DISTINCT FROM g.capacity
