SELECT b.gen_id,
       CAST(row_number() OVER (PARTITION BY b.gen_id ORDER BY abs(b.gen_mw - a.gen_mw) DESC, b.datetime) AS INTEGER)
           AS place,
       b.datetime, a.gen_mw AS from_mw, b.gen_mw AS to_mw, b.gen_mw - a.gen_mw AS ramp_mw
FROM credible_readings a
JOIN credible_readings b ON b.gen_id = a.gen_id AND b.datetime = a.datetime + INTERVAL 30 MINUTE
WHERE a.gen_mw <> b.gen_mw
QUALIFY place <= 5
