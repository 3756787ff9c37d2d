SELECT CAST(loc_id AS VARCHAR) AS loc_id, loc_name FROM locations
