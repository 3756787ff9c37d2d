SELECT g.gen_id,
       (SELECT count(*) FROM readings x WHERE x.gen_id = g.gen_id) AS n_raw,
       (SELECT count(*) FROM metered_output x WHERE x.gen_id = g.gen_id) AS n_valid,
       (SELECT count(*) FROM meter_series x WHERE x.gen_id = g.gen_id) AS n_distinct,
       (SELECT count(*) FROM aligned_series x WHERE x.gen_id = g.gen_id) AS n_aligned,
       (SELECT count(*) FROM drop_flatlines x WHERE x.gen_id = g.gen_id) AS n_moving,
       (SELECT count(*) FROM drop_flatlines x LEFT JOIN excluded_times e USING (gen_id, datetime)
        WHERE x.gen_id = g.gen_id AND e.curtailed IS NOT TRUE) AS n_uncurtailed,
       (SELECT count(*) FROM clean_history x WHERE x.gen_id = g.gen_id) AS n_clean
FROM active_generators g
