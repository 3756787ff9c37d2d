SELECT loc_id, target_datetime, frcst_datetime, last(if(isnan(f_ws_mean), NULL, f_ws_mean) ORDER BY seq) AS ws
FROM forecasts
WHERE loc_id IS NOT NULL AND target_datetime IS NOT NULL AND frcst_datetime IS NOT NULL
GROUP BY loc_id, target_datetime, frcst_datetime
