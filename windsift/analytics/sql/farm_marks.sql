SELECT * EXCLUDE (first_time, last_time),
       make_timestamp(1800000000 * unnest(generate_series(
           CAST(ceil(epoch(first_time) / 1800) AS BIGINT), CAST(floor(epoch(last_time) / 1800) AS BIGINT)
       ))) AS datetime
FROM (
    SELECT gen_id, capacity, frcstr_id, loc_id, station_id, min(datetime) AS first_time, max(datetime) AS last_time
    FROM aligned_series WHERE capacity > 0 GROUP BY ALL
)
