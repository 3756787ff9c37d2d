SELECT g.gen_id,
       CASE WHEN g.gen_id NOT IN (SELECT gen_id FROM generator_roster) THEN 'no_location'
            WHEN g.gen_id NOT IN (SELECT gen_id FROM aligned_series) THEN 'no_overlap'
            ELSE 'ok' END AS status,
       (SELECT count(*) FROM clean_history h WHERE h.gen_id = g.gen_id) AS n_rows
FROM active_generators g
