SELECT DISTINCT gen_id, frcstr_id, loc_id, station_id FROM generator_roster
