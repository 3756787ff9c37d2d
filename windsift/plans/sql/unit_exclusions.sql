SELECT bmu_id, datetime, bool_or(kind = 'curtailed') AS curtailed, bool_or(kind = 'constrained') AS constrained
FROM (
    SELECT bmu_id, datetime, 'curtailed' AS kind FROM curtailed_periods
    UNION ALL
    SELECT bmu_id, datetime, 'constrained' FROM constrained_periods
)
GROUP BY bmu_id, datetime
