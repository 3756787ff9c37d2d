SELECT DISTINCT gen_id, capacity, frcstr_id, loc_id, station_id, coalesce(station_id, loc_id) AS source_id,
       station_id IS NOT NULL AS observed
FROM generator_roster
