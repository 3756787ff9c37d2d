SELECT bmu_id, datetime_from, datetime_to,
       CASE WHEN datetime_from IS NULL OR datetime_to IS NULL THEN 'unbounded'
            WHEN datetime_from > datetime_to THEN 'inverted'
            WHEN datetime_from <= covered_to THEN 'overlap'
            WHEN datetime_from > covered_to + INTERVAL 1 SECOND THEN 'gap' END AS finding,
       covered_to
FROM (
    SELECT u.bmu_id, u.datetime_from, u.datetime_to, max(e.datetime_to) AS covered_to
    FROM units u
    LEFT JOIN units e
      ON e.bmu_id = u.bmu_id AND u.datetime_from <= u.datetime_to AND e.datetime_from <= e.datetime_to
     AND (e.datetime_from, e.datetime_to) < (u.datetime_from, u.datetime_to)
    GROUP BY u.bmu_id, u.datetime_from, u.datetime_to
)
WHERE finding IS NOT NULL
