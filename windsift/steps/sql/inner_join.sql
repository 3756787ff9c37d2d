SELECT gen_id, gen_name, capacity, end_date, fuel_i, datetime_from, datetime_to
FROM farms
JOIN units ON bmu_id = gen_name
