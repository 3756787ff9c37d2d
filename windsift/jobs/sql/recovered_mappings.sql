SELECT gen_id, CAST(NULL AS BIGINT) AS frcstr_id, CAST(NULL AS BIGINT) AS loc_id, station_id FROM best_stations
