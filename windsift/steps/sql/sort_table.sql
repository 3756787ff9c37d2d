SELECT * FROM locations ORDER BY loc_name NULLS LAST, loc_id
