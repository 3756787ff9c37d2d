WITH verified AS (
    SELECT f.loc_id, f.ws AS forecast, o.ws AS observed
    FROM forecast_series f
    JOIN (SELECT DISTINCT * FROM location_stations) s ON s.loc_id = f.loc_id
    JOIN plausible_station_wind o ON o.stnum = s.station_id AND o.datetime = f.datetime
    WHERE f.ws >= 0 AND f.ws < 50
), lines AS (
    SELECT loc_id, regr_slope(observed, forecast) AS slope, regr_intercept(observed, forecast) AS intercept
    FROM verified
    GROUP BY loc_id
    HAVING count(*) >= 24 AND count(DISTINCT forecast) >= 2
)
SELECT loc_id, count(*) AS n_pairs, slope, intercept, sqrt(avg((forecast - observed) ^ 2)) AS rmse_before,
       sqrt(avg((intercept + slope * forecast - observed) ^ 2)) AS rmse_after
FROM verified
JOIN lines USING (loc_id)
GROUP BY loc_id, slope, intercept
