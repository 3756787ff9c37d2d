SELECT *
FROM short_range_forecasts
QUALIFY row_number() OVER (PARTITION BY loc_id, datetime ORDER BY frcst_datetime DESC, seq DESC) = 1
