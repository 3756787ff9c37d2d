SELECT gen_id, (CAST(epoch(datetime) AS BIGINT) + 899) % 1800 - 899 AS offset_seconds, count(*) AS n_readings,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime,
       count(*) / sum(count(*)) OVER farm AS share
FROM meter_series
GROUP BY gen_id, offset_seconds
WINDOW farm AS (PARTITION BY gen_id)
QUALIFY offset_seconds <> 0 AND sum(count(*)) OVER farm >= 10 AND 10 * count(*) >= 9 * sum(count(*)) OVER farm
