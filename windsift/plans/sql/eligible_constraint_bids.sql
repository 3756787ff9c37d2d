SELECT b.bmu_id, b.sett_date, c.gmt_prd_dtm + INTERVAL 30 MINUTE AS datetime, b.cst_group,
       if(isnan(b.cvol), NULL, b.cvol) AS cvol, if(isnan(b.vwa_pb), NULL, b.vwa_pb) AS vwa_pb
FROM constraint_bids b
JOIN settlement_calendar c USING (sett_date, sett_period)
WHERE b.bmu_id IN (SELECT bmu_id FROM eligible_units)
