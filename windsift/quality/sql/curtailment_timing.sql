SELECT CAST(30 + 30 * step AS INTEGER) AS shift_minutes, count(*) AS n_readings,
       avg(r.gen_mw / r.capacity) AS load_factor
FROM (SELECT gen_id, datetime, unnest(range(-3, 4)) AS step FROM excluded_times WHERE curtailed) c
JOIN credible_readings r ON r.gen_id = c.gen_id AND r.datetime = c.datetime + to_minutes(30 * step)
WHERE r.capacity > 0
GROUP BY step
