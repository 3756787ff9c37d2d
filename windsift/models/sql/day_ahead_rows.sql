SELECT h.*, a.loc_id, CAST(h.datetime AS DATE) - INTERVAL 12 HOUR AS deadline
FROM clean_history h
JOIN aligned_series a USING (gen_id, datetime)
WHERE h.ws >= 0 AND h.ws < 50 AND h.gen_mw <= h.capacity
