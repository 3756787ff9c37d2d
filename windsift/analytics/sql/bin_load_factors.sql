SELECT gen_id, capacity, ws_bin, avg(gen_mw / capacity) AS own
FROM curve_points
WHERE capacity > 0 AND gen_mw <= capacity
GROUP BY gen_id, capacity, ws_bin
