SELECT m.gen_id, m.datetime, m.gen_mw, s.station_id,
       CASE WHEN m.datetime <= w.datetime + INTERVAL 60 MINUTE THEN w.datetime END AS wind_datetime,
       CASE WHEN m.datetime <= w.datetime + INTERVAL 60 MINUTE THEN w.ws END AS ws
FROM meter_series m
JOIN (
    SELECT gen_id, max(station_id) AS station_id
    FROM generator_locations
    JOIN location_stations USING (loc_id)
    WHERE station_id IS NOT NULL
    GROUP BY gen_id
) s ON s.gen_id = m.gen_id
ASOF LEFT JOIN plausible_station_wind w ON w.stnum = s.station_id AND w.datetime <= m.datetime
