SELECT cst_group, sett_date, count(*) AS n_bids, count(DISTINCT bmu_id) AS n_units, sum(cvol) AS volume_mwh,
       sum(cvol * vwa_pb) AS cost
FROM eligible_constraint_bids
GROUP BY cst_group, sett_date
