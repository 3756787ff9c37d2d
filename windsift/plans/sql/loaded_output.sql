SELECT gen_id, datetime, CASE WHEN gen_mw <= 0 THEN 0 ELSE gen_mw END AS gen_mw, seq, loaded_at
FROM parsed_readings
WHERE gen_id IS NOT NULL AND datetime >= TIMESTAMP '2011-01-01'
