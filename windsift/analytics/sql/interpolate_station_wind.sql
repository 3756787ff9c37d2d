SELECT stnum, datetime, ws, false AS interpolated FROM plausible_station_wind WHERE minute(datetime) IN (0, 30)
UNION ALL
SELECT stnum, mark, ws + (next_ws - ws) * epoch(mark - datetime) / epoch(next_time - datetime), true
FROM (
    SELECT *, unnest(range(time_bucket(INTERVAL 30 MINUTE, datetime), next_time, INTERVAL 30 MINUTE)) AS mark
    FROM (
        SELECT *, lead(datetime) OVER w AS next_time, lead(ws) OVER w AS next_ws
        FROM plausible_station_wind
        WINDOW w AS (PARTITION BY stnum ORDER BY datetime)
    )
    WHERE next_time <= datetime + INTERVAL 2 HOUR
)
WHERE mark > datetime
