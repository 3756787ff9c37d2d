SELECT * FROM unit_exclusions WHERE bmu_id IN (SELECT bmu_id FROM curtailed_periods)
