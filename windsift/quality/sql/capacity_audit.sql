SELECT gen_id, capacity, max(gen_mw) AS plateau_mw, CASE WHEN capacity > 0 THEN 'too_low' ELSE 'missing' END AS finding
FROM (
    SELECT * FROM meter_series
    WINDOW w AS (PARTITION BY gen_id ORDER BY datetime)
    QUALIFY gen_mw = lag(gen_mw) OVER w AND gen_mw = lag(gen_mw, 2) OVER w
)
JOIN farms USING (gen_id)
WHERE gen_mw > 0 AND (capacity IS NULL OR gen_mw > capacity)
GROUP BY gen_id, capacity
