SELECT *
FROM resolve_periods a
WHERE qab < 0 AND gmt_prd_dtm >= TIMESTAMP '2011-01-01' AND EXISTS (
    SELECT 1 FROM units u
    WHERE u.bmu_id = a.bmu_id AND u.fuel_i = 'WIND' AND a.gmt_prd_dtm BETWEEN u.datetime_from AND u.datetime_to
)
