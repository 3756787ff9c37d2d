SELECT * REPLACE (if(isnan(ws), NULL, ws) AS ws) FROM observations WHERE gdate >= 20110101
