SELECT m.gen_id, m.datetime, m.gen_mw, g.capacity
FROM meter_series m
JOIN farms g ON g.gen_id = m.gen_id
WHERE m.gen_mw <= g.capacity
