SELECT * FROM readings WHERE gen_id IN (SELECT gen_id FROM active_as_of)
