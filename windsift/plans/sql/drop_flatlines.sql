SELECT datetime, ws, gen_mw, gen_id, capacity
FROM aligned_series
WINDOW w AS (PARTITION BY gen_id ORDER BY datetime)
QUALIFY row_number() OVER w = 1 OR gen_mw = capacity OR gen_mw <> lag(gen_mw) OVER w
