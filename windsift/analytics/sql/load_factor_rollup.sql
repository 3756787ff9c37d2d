SELECT CASE WHEN gen_id IS NULL AND month_start IS NULL THEN 'fleet'
            WHEN gen_id IS NULL THEN 'month'
            WHEN month_start IS NULL THEN 'generator'
            ELSE 'generator_month' END AS grain,
       gen_id, month_start, count(*) AS n_readings, sum(gen_mw) / 2 AS energy_mwh,
       sum(gen_mw) / sum(capacity) AS load_factor
FROM (
    SELECT *, CAST(date_trunc('month', datetime) AS DATE) AS month_start
    FROM credible_readings
    WHERE capacity > 0 AND minute(datetime) IN (0, 30) AND second(datetime) = 0
)
GROUP BY CUBE (gen_id, month_start)
HAVING count(*) > 0
