SELECT stnum, datetime, knots * CAST('0.514444' AS DOUBLE) AS ws, seq
FROM parsed_observations
WHERE stnum IS NOT NULL AND gdate >= 20110101
