SELECT r.gen_id, run_end AS last_datetime, gen_mw, run_start, n_readings,
       n_readings >= 2 AND gen_mw IS DISTINCT FROM capacity AS stuck
FROM meter_runs r
LEFT JOIN farms g ON g.gen_id = r.gen_id
QUALIFY run_end = max(run_end) OVER (PARTITION BY r.gen_id)
