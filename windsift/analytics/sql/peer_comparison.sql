WITH located AS (
    SELECT loc_id, gen_id, datetime, gen_mw / capacity AS load_factor
    FROM credible_readings
    JOIN (SELECT DISTINCT gen_id, loc_id FROM generator_locations) USING (gen_id)
    WHERE capacity > 0
)
SELECT loc_id, gen_id, CAST(datetime AS DATE) AS reading_date, count(*) AS n_readings,
       avg(load_factor) AS load_factor, avg(peers) AS peer_load_factor
FROM (
    SELECT *,
           avg(load_factor) OVER (
               PARTITION BY loc_id, datetime
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS peers
    FROM located
    WHERE loc_id IS NOT NULL
)
WHERE peers IS NOT NULL
GROUP BY loc_id, gen_id, reading_date
