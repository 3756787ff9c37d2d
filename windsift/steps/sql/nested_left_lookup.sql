SELECT l.*, s.station_id, d.*
FROM locations l
LEFT JOIN location_stations s ON s.loc_id = l.loc_id
LEFT JOIN stations d ON d.stnum = s.station_id
