SELECT r.gen_id, r.datetime, r.forecast_ws,
       coalesce(avg(t.gen_mw) FILTER (floor(t.ws) = floor(r.forecast_ws)), avg(t.gen_mw)) AS predicted_mw,
       avg(t.gen_mw) AS baseline_mw, r.gen_mw
FROM (
    SELECT u.*, f.f_ws_mean AS forecast_ws
    FROM day_ahead_rows u
    JOIN forecasts f ON f.loc_id = u.loc_id AND f.target_datetime = u.datetime AND f.frcst_datetime <= u.deadline
    QUALIFY row_number() OVER (PARTITION BY u.gen_id, u.datetime ORDER BY f.frcst_datetime DESC, f.seq DESC) = 1
) r
JOIN day_ahead_rows t ON t.gen_id = r.gen_id AND t.datetime < r.deadline
WHERE r.forecast_ws >= 0 AND r.forecast_ws < 50
GROUP BY r.gen_id, r.datetime, r.forecast_ws, r.gen_mw
