SELECT stnum, gdate, gtime, knots AS ws, seq,
       CASE WHEN stnum IS NULL THEN 'no_station'
            WHEN day IS NULL THEN 'bad_date'
            WHEN minutes IS NULL THEN 'bad_time'
            WHEN knots IS NULL THEN 'no_speed'
            WHEN knots < 0 OR knots * CAST('0.514444' AS DOUBLE) >= 50 THEN 'implausible_speed' END AS reason
FROM parsed_observations
WHERE reason IS NOT NULL
