SELECT gen_id, datetime, gen_mw, seq FROM loaded_output
