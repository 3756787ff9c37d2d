SELECT gen_id, row_number() OVER w AS row_no, datetime, seq, gen_mw, abs(gen_mw - lag(gen_mw) OVER w) AS step_mw
FROM metered_output
WINDOW w AS (PARTITION BY gen_id ORDER BY datetime, seq)
