SELECT loc_id, datetime, ws, seq
FROM short_range_forecasts
QUALIFY rank() OVER (PARTITION BY loc_id, datetime ORDER BY frcst_datetime DESC) = 1
