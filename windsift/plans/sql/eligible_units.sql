SELECT DISTINCT bmu_id
FROM units
WHERE mapped AND (
    (fuel_i = 'WIND' AND bmu_id <> 'ZORVW-1')
    OR (bmu_id IN ('ZAGG-01', 'ZAGG-02', 'ZAGG-03', 'ZAGG-04') AND datetime_from <= (SELECT run_time FROM run))
)
