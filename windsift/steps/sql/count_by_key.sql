SELECT gen_id, count(*) AS n_rows FROM readings GROUP BY gen_id
