SELECT * REPLACE (CASE WHEN gen_mw <= 0 THEN 0 ELSE gen_mw END AS gen_mw) FROM parsed_readings
