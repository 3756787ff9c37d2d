SELECT gen_id, seq, loaded_at, strftime(loaded_at, '%Y%m%d') AS label FROM readings
