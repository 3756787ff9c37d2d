SELECT ws_bin,
       CASE WHEN gen_mw > capacity THEN 21 ELSE CAST(floor(gen_mw / capacity * 20) AS INTEGER) END AS load_bin,
       count(*) AS n_rows, count(DISTINCT gen_id) AS n_generators,
       count(*) / sum(count(*)) OVER (PARTITION BY ws_bin) AS share
FROM curve_points
WHERE capacity > 0
GROUP BY ws_bin, load_bin
