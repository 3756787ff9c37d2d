SELECT stnum, datetime, ws FROM station_series WHERE ws >= 0 AND ws < 50
