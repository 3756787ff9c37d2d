SELECT gen_id, datetime, gen_mw, seq FROM meter_series ANTI JOIN excluded_times USING (gen_id, datetime)
