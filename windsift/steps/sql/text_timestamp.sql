SELECT gen_id, seq, metered_datetime, datetime FROM parsed_readings
