SELECT bmu_id, min(datetime) AS first_datetime, max(datetime) AS last_datetime, count(*) AS n_bids,
       sum(cvol) AS volume_mwh
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 2 HOUR) OVER (PARTITION BY bmu_id ORDER BY datetime) AS spell
    FROM (
        SELECT *, datetime - lag(datetime) OVER (PARTITION BY bmu_id ORDER BY datetime) AS gap
        FROM constrained_periods
    )
)
GROUP BY bmu_id, spell
