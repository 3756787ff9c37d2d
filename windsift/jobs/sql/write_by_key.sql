SELECT * FROM observed_wind WHERE datetime IS NOT NULL
