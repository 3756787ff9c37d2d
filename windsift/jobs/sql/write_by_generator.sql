SELECT gen_id, count(*) AS n_rows, min(datetime) AS first_datetime, max(datetime) AS last_datetime,
       sum(gen_mw) AS sum_mw
FROM metered_output
GROUP BY gen_id
