SELECT loc_id, target_datetime, count(*) AS n_issues, first(ws ORDER BY frcst_datetime) AS first_ws,
       last(ws ORDER BY frcst_datetime) AS last_ws, max(step) AS largest_step
FROM (
    SELECT *, abs(ws - lag(ws) OVER (PARTITION BY loc_id, target_datetime ORDER BY frcst_datetime)) AS step
    FROM forecast_issues
    WHERE frcst_datetime < target_datetime AND ws >= 0 AND ws < 50
)
GROUP BY loc_id, target_datetime
HAVING count(*) >= 2
