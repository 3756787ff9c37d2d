SELECT stnum, gdate, gtime, seq, datetime FROM parsed_observations
