SELECT f.*,
       EXISTS (
           SELECT 1 FROM aligned_series a
           WHERE a.gen_id = f.gen_id AND a.frcstr_id IS NOT DISTINCT FROM f.frcstr_id
             AND a.loc_id = f.loc_id AND a.station_id IS NOT DISTINCT FROM f.station_id
       ) AS chosen
FROM (
    SELECT gen_id, frcstr_id, loc_id, station_id, count(*) AS n_pairs,
           CASE WHEN count(DISTINCT ws) > 1 AND count(DISTINCT gen_mw) > 1 THEN corr(ws, gen_mw) END AS correlation
    FROM all_pairs
    WHERE ws >= 0 AND ws < 50 AND gen_mw <= capacity
    GROUP BY gen_id, frcstr_id, loc_id, station_id
) f
