SELECT * REPLACE (if(isnan(f_ws_mean), NULL, f_ws_mean) AS f_ws_mean)
FROM forecasts
WHERE loc_id IS NOT NULL AND target_datetime IS NOT NULL
QUALIFY frcst_datetime = max(frcst_datetime) OVER (PARTITION BY loc_id, target_datetime)
