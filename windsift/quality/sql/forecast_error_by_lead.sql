SELECT (epoch_us(f.target_datetime) - epoch_us(f.frcst_datetime)) // 3600000000 AS lead_hours,
       count(*) AS n_pairs, avg(f.ws - o.ws) AS bias, avg(abs(f.ws - o.ws)) AS mae,
       sqrt(avg((f.ws - o.ws) ^ 2)) AS rmse
FROM forecast_issues f
JOIN (SELECT DISTINCT * FROM location_stations) s ON s.loc_id = f.loc_id
JOIN station_series o ON o.stnum = s.station_id AND o.datetime = f.target_datetime
WHERE f.target_datetime >= f.frcst_datetime AND f.ws >= 0 AND f.ws < 50 AND o.ws >= 0 AND o.ws < 50
GROUP BY lead_hours
