SELECT * FROM farms WHERE end_date IS NULL OR end_date > (SELECT run_time FROM run)
