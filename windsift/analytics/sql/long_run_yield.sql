SELECT w.gen_id, max(c.capacity) AS capacity, count(c.own) / count(*) AS coverage,
       avg(coalesce(c.own, CASE WHEN w.ws < 25 OR f.ws_bin = floor(w.ws * 2) THEN f.level END, 0)) AS load_factor,
       load_factor * max(c.capacity) * 8766 AS annual_mwh
FROM routed_wind w
JOIN last_mapping_wins m
    ON m.gen_id = w.gen_id AND m.loc_id = w.loc_id
    AND m.frcstr_id IS NOT DISTINCT FROM w.frcstr_id AND m.station_id IS NOT DISTINCT FROM w.station_id
LEFT JOIN bin_load_factors c ON c.gen_id = w.gen_id AND c.ws_bin = floor(w.ws * 2)
ASOF LEFT JOIN (SELECT ws_bin, avg(own) AS level FROM bin_load_factors GROUP BY ws_bin) f ON floor(w.ws * 2) >= f.ws_bin
WHERE w.ws >= 0 AND w.ws < 50
GROUP BY w.gen_id
HAVING coverage > 0
