SELECT stnum, datetime, seq FROM station_series
