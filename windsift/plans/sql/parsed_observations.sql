SELECT *, day + to_minutes(minutes) AS datetime
FROM (
    SELECT stnum, gdate, gtime, if(isnan(ws), NULL, ws) AS knots, seq,
           CASE WHEN gdate BETWEEN 10000000 AND 99999999
                THEN try_strptime(CAST(gdate AS VARCHAR), '%Y%m%d') END AS day,
           CASE WHEN gtime BETWEEN 0 AND 2400 AND gtime % 100 < 60
                THEN gtime // 100 * 60 + gtime % 100 END AS minutes
    FROM observations
)
