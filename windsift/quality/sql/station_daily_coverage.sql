SELECT station_id, obs_date,
       (SELECT count(*) FROM observed_wind
        WHERE stnum = station_id AND CAST(datetime AS DATE) = obs_date) AS n_rows,
       (SELECT count(DISTINCT datetime) FROM observed_wind
        WHERE stnum = station_id AND CAST(datetime AS DATE) = obs_date) AS n_times,
       (SELECT count(*) FROM station_series
        WHERE stnum = station_id AND CAST(datetime AS DATE) = obs_date
          AND minute(datetime) IN (0, 30) AND ws >= 0 AND ws < 50) AS n_usable
FROM (
    SELECT DISTINCT station_id,
           CAST(unnest(range(DATE '2011-01-01', DATE '2011-04-01', INTERVAL 1 DAY)) AS DATE) AS obs_date
    FROM location_stations
    WHERE station_id IS NOT NULL
)
