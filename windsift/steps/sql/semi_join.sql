SELECT * REPLACE (if(isnan(cvol), NULL, cvol) AS cvol, if(isnan(vwa_pb), NULL, vwa_pb) AS vwa_pb)
FROM constraint_bids
WHERE bmu_id IN (SELECT bmu_id FROM eligible_units)
