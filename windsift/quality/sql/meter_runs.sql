SELECT gen_id, min(datetime) AS run_start, max(datetime) AS run_end, count(*) AS n_readings, max(gen_mw) AS gen_mw
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY gen_id ORDER BY datetime) AS run_no
    FROM (
        SELECT *, (gen_mw = lag(gen_mw) OVER (PARTITION BY gen_id ORDER BY datetime)) IS NOT TRUE AS starts
        FROM meter_series
    )
)
GROUP BY gen_id, run_no
