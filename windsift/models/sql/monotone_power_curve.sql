-- A bin's value is the greatest, over all starts at or before it, of the least mean of a stretch through it.
WITH bins AS (
    SELECT gen_id, ws_bin, count(*) AS n_rows, sum(gen_mw) AS total FROM operating_points GROUP BY gen_id, ws_bin
), stretches AS (
    SELECT b.gen_id, a.ws_bin AS start, b.ws_bin, b.n_rows, sum(b.total) OVER w / sum(b.n_rows) OVER w AS mean
    FROM bins a
    JOIN bins b ON b.gen_id = a.gen_id AND b.ws_bin >= a.ws_bin
    WINDOW w AS (PARTITION BY a.gen_id, a.ws_bin ORDER BY b.ws_bin)
)
SELECT gen_id, ws_bin, n_rows, max(least_mean) AS fitted_mw
FROM (SELECT *, min(mean) OVER (PARTITION BY gen_id, start ORDER BY ws_bin DESC) AS least_mean FROM stretches)
GROUP BY gen_id, ws_bin, n_rows
