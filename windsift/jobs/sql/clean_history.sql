SELECT * FROM drop_flatlines ANTI JOIN excluded_times USING (gen_id, datetime)
