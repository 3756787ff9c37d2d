SELECT h.gen_id, count(*) AS n_rows, count(*) - count(u.gen_id) AS n_constrained
FROM clean_history h
LEFT JOIN clean_history_ungated u ON u.gen_id = h.gen_id AND u.datetime = h.datetime
GROUP BY h.gen_id
HAVING n_constrained > 0
