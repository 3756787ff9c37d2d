SELECT * FROM observed_wind WHERE seq IN (SELECT seq FROM station_series)
