SELECT loc_id, target_datetime AS datetime, frcst_datetime, if(isnan(f_ws_mean), NULL, f_ws_mean) AS ws, seq
FROM forecasts
WHERE loc_id IS NOT NULL
  AND frcst_datetime < target_datetime AND target_datetime < frcst_datetime + INTERVAL 6 HOUR
