SELECT gen_id, gen_name, capacity, end_date
FROM farms
WHERE (end_date IS NULL OR end_date > (SELECT run_time FROM run))
  AND gen_id IN (SELECT gen_id FROM readings)
