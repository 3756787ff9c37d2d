SELECT gen_id, window_start, count(*) AS n_rows, count(*) - count(gen_mw) AS n_missing,
       min(gen_mw) AS min_mw, max(gen_mw) AS max_mw
FROM (
    SELECT *, time_bucket(INTERVAL 3 HOUR, datetime) - to_hours(unnest([0, 3])) AS window_start
    FROM metered_output
)
GROUP BY gen_id, window_start
