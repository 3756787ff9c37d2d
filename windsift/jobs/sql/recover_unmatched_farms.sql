SELECT gen_id, status, station_id, coalesce(n_pairs, 0) AS n_pairs, correlation, coalesce(h.n_rows, 0) AS n_rows
FROM run_report
LEFT JOIN best_stations USING (gen_id)
LEFT JOIN (SELECT gen_id, count(*) AS n_rows FROM recovered_history GROUP BY gen_id) h USING (gen_id)
WHERE status <> 'ok'
