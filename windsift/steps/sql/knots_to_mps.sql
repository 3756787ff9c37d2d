SELECT stnum, seq, knots, knots * CAST('0.514444' AS DOUBLE) AS ws FROM parsed_observations
