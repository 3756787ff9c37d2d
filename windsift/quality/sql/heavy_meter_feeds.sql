SELECT gen_id, count(*) AS n_rows, (SELECT count(gen_id) FROM readings) AS total_rows
FROM readings
WHERE gen_id IS NOT NULL
GROUP BY gen_id
HAVING count(*) * 250 >= (SELECT count(gen_id) FROM readings)
