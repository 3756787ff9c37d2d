SELECT m.gen_id, m.datetime, m.gen_mw,
       CASE WHEN m.gen_id NOT IN (SELECT gen_id FROM active_generators) THEN 'inactive'
            WHEN m.gen_id NOT IN (SELECT gen_id FROM generator_roster) THEN 'no_location'
            WHEN a.gen_id IS NULL THEN 'no_wind'
            WHEN d.gen_id IS NULL THEN 'flat'
            WHEN e.curtailed THEN 'curtailed'
            ELSE 'constrained' END AS reason
FROM meter_series m
LEFT JOIN aligned_series a ON a.gen_id = m.gen_id AND a.datetime = m.datetime
LEFT JOIN drop_flatlines d ON d.gen_id = m.gen_id AND d.datetime = m.datetime
LEFT JOIN excluded_times e ON e.gen_id = m.gen_id AND e.datetime = m.datetime
LEFT JOIN clean_history h ON h.gen_id = m.gen_id AND h.datetime = m.datetime
WHERE h.gen_id IS NULL
