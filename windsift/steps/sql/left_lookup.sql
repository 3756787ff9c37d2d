SELECT m.loc_id, m.gen_id, m.frcstr_id, s.station_id
FROM generator_locations m
LEFT JOIN location_stations s ON s.loc_id = m.loc_id
