SELECT loc_id FROM generator_locations UNION SELECT loc_id FROM location_stations
