SELECT DISTINCT m.gen_id, o.stnum, m.datetime, o.ws, m.gen_mw, m.seq AS meter_seq, o.seq AS wind_seq
FROM metered_output m
JOIN generator_locations g ON g.gen_id = m.gen_id
JOIN location_stations s ON s.loc_id = g.loc_id
JOIN observed_wind o ON o.stnum = s.station_id AND o.datetime = m.datetime
