SELECT stnum, datetime, last(knots ORDER BY seq) * CAST('0.514444' AS DOUBLE) AS ws, max(seq) AS seq,
       count(DISTINCT knots) > 1 AS conflicting
FROM parsed_observations
WHERE stnum IS NOT NULL AND gdate >= 20110101 AND datetime IS NOT NULL
GROUP BY stnum, datetime
