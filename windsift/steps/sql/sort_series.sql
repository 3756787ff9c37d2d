SELECT * FROM observed_wind WHERE datetime IS NOT NULL ORDER BY stnum, datetime, seq
