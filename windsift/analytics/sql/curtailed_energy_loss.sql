SELECT a.gen_id, count(*) AS n_excluded, count(c.median_mw - a.gen_mw) AS n_estimated,
       sum(greatest(c.median_mw - a.gen_mw, 0)) / 2 AS lost_mwh
FROM aligned_series a
JOIN excluded_times e ON e.gen_id = a.gen_id AND e.datetime = a.datetime
LEFT JOIN binned_power_curve c ON c.gen_id = a.gen_id AND c.ws_bin = floor(a.ws * 2)
GROUP BY a.gen_id
