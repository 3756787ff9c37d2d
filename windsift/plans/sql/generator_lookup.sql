SELECT g.gen_id, g.gen_name, g.capacity, m.loc_id, s.station_id
FROM farms g
JOIN generator_locations m ON m.gen_id = g.gen_id
LEFT JOIN location_stations s ON s.loc_id = m.loc_id
