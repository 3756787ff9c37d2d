SELECT bmu_id, datetime_from, (SELECT run_time FROM run) AS run_time,
       datetime_from <= (SELECT run_time FROM run) AS started
FROM units
