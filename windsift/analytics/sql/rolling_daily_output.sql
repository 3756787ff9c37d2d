SELECT gen_id, datetime, count(gen_mw) OVER w AS n_readings, avg(gen_mw) OVER w AS mean_mw,
       max(gen_mw) OVER w AS max_mw
FROM meter_series
WINDOW w AS (PARTITION BY gen_id ORDER BY datetime RANGE INTERVAL '23:59:59' PRECEDING)
QUALIFY minute(datetime) IN (0, 30) AND second(datetime) = 0
