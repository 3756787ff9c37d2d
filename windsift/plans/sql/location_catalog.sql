SELECT l.loc_id, l.loc_name, d.stnum,
       regexp_replace(d.stname, (SELECT padding FROM white_space), '', 'g') AS stname,
       regexp_replace(d.stcode, (SELECT padding FROM white_space), '', 'g') AS stcode,
       s.station_id
FROM locations l
LEFT JOIN location_stations s ON s.loc_id = l.loc_id
LEFT JOIN stations d ON d.stnum = s.station_id
WHERE l.loc_id IN (SELECT loc_id FROM generator_locations) OR l.loc_id IN (SELECT loc_id FROM location_stations)
ORDER BY l.loc_name NULLS LAST
