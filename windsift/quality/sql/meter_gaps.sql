SELECT gen_id, gap_start, gap_end,
       len(range(time_bucket(INTERVAL 30 MINUTE, gap_start), gap_end, INTERVAL 30 MINUTE)) - 1 AS n_missing
FROM (
    SELECT gen_id, lag(datetime) OVER (PARTITION BY gen_id ORDER BY datetime) AS gap_start, datetime AS gap_end
    FROM meter_series
    WHERE gen_mw IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 30 MINUTE
