SELECT load_date, count(*) AS n_rows, count(DISTINCT gen_id) AS n_generators,
       count(DISTINCT (gen_id, datetime)) AS n_readings,
       CAST(sum(count(*) FILTER (arrival = 1)) OVER (ORDER BY load_date) AS BIGINT) AS n_readings_to_date
FROM (
    SELECT gen_id, datetime, CAST(loaded_at AS DATE) AS load_date,
           row_number() OVER (PARTITION BY gen_id, datetime ORDER BY loaded_at) AS arrival
    FROM loaded_output
)
GROUP BY load_date
