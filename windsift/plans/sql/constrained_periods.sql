SELECT bmu_id, datetime, cst_group, cvol, vwa_pb FROM eligible_constraint_bids
