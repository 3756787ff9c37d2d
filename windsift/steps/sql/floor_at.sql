SELECT gen_id, seq, gen_mw, CASE WHEN gen_mw <= 0 THEN 0 ELSE gen_mw END AS floored_mw FROM readings
