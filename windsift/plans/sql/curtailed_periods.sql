SELECT a.bmu_id, c.gmt_prd_dtm + INTERVAL 30 MINUTE AS datetime
FROM acceptances a
JOIN settlement_calendar c USING (sett_date, sett_period)
JOIN units u ON u.bmu_id = a.bmu_id AND u.datetime_from <= c.gmt_prd_dtm AND c.gmt_prd_dtm <= u.datetime_to
WHERE a.qab < 0 AND u.fuel_i = 'WIND' AND c.gmt_prd_dtm >= TIMESTAMP '2011-01-01'
