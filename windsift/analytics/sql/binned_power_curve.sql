SELECT gen_id, ws_bin, count(*) AS n_rows, avg(ws) AS mean_ws, avg(gen_mw) AS mean_mw,
       list(gen_mw ORDER BY gen_mw)[(count(*) + 1) // 2] AS median_mw
FROM curve_points
GROUP BY gen_id, ws_bin
