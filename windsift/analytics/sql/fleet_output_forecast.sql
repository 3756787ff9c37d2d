SELECT f.datetime, count(*) AS n_generators, sum(c.median_mw) AS forecast_mw
FROM (SELECT DISTINCT gen_id, loc_id FROM aligned_series) g
JOIN forecast_series f ON f.loc_id = g.loc_id
JOIN binned_power_curve c ON c.gen_id = g.gen_id AND c.ws_bin = floor(f.ws * 2)
GROUP BY f.datetime
