SELECT gen_id, stnum AS station_id, count(*) AS n_pairs, corr(gen_mw, ws) AS correlation
FROM meter_series
JOIN (SELECT gen_id, capacity FROM farms JOIN run_report USING (gen_id) WHERE status <> 'ok') USING (gen_id)
JOIN station_series USING (datetime)
WHERE ws >= 0 AND ws < 25 AND gen_mw <= capacity
GROUP BY gen_id, stnum
HAVING n_pairs >= 100 AND min(ws) < max(ws) AND min(gen_mw) < max(gen_mw)
QUALIFY row_number() OVER (PARTITION BY gen_id ORDER BY correlation DESC, stnum) = 1
