SELECT gen_id, datetime, last(gen_mw ORDER BY seq) AS gen_mw, max(seq) AS seq, count(DISTINCT seq) AS n_versions
FROM metered_output
GROUP BY gen_id, datetime
