SELECT m.*, s.datetime, 'observed' AS source, s.ws
FROM weather_mappings m
JOIN station_series s ON s.stnum = m.station_id
UNION ALL
SELECT m.*, f.datetime, 'forecast', f.ws
FROM weather_mappings m
JOIN forecast_series f ON f.loc_id = m.loc_id
WHERE m.station_id IS NULL
