SELECT CAST(loaded_at AS DATE) AS load_date,
       CASE WHEN g.gen_id IS NULL THEN 'unknown_generator'
            WHEN datetime IS NULL THEN 'bad_time'
            WHEN datetime < TIMESTAMP '2011-01-01' THEN 'too_early'
            WHEN gen_mw IS NULL THEN 'no_value'
            ELSE 'accepted' END AS status,
       count(*) AS n_rows, count(DISTINCT seq) AS n_records
FROM parsed_readings r
LEFT JOIN generators g ON g.gen_id = r.gen_id
GROUP BY load_date, status
