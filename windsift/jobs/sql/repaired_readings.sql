SELECT gen_id, gen_mw, seq, loaded_at,
       coalesce(strftime(datetime - to_seconds(offset_seconds), '%Y-%m-%d %H:%M:%S'), metered_datetime)
           AS metered_datetime
FROM parsed_readings
LEFT JOIN meter_clock_offsets USING (gen_id)
