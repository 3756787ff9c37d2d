SELECT loc_id, datetime, last(ws ORDER BY seq) AS ws FROM forecast_wind GROUP BY loc_id, datetime
