SELECT DISTINCT gen_id, datetime, gen_mw, coalesce(station_id, loc_id) AS source_id,
       station_id IS NOT NULL AS observed, ws
FROM all_pairs
