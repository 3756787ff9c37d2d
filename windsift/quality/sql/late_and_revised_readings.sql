SELECT gen_id, count(*) AS n_readings, count(*) FILTER (delay > 48 * 3600) AS n_late,
       count(*) FILTER (revised) AS n_revised, max(delay) AS max_delay_seconds
FROM (
    SELECT gen_id, CAST(floor((epoch_us(min(loaded_at)) - epoch_us(datetime)) / 1e6) AS BIGINT) AS delay,
           first(gen_mw ORDER BY seq) IS DISTINCT FROM last(gen_mw ORDER BY seq) AS revised
    FROM loaded_output
    GROUP BY gen_id, datetime
)
GROUP BY gen_id
