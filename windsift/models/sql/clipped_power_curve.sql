WITH RECURSIVE clipping AS (
    SELECT gen_id, ws_bin, count(*) AS n_rows, list(gen_mw) AS kept, 0 AS n_rounds
    FROM curve_points
    GROUP BY gen_id, ws_bin
    UNION ALL
    SELECT gen_id, ws_bin, n_rows, near, n_rounds + 1
    FROM (
        SELECT *, list_filter(kept, lambda x: abs(x - mean) <= 3 * deviation + 0.000001) AS near
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM clipping)
    )
    WHERE len(near) < len(kept)
)
SELECT gen_id, ws_bin, n_rows, len(kept) AS n_kept, list_avg(kept) AS mean_mw, n_rounds
FROM clipping
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY gen_id, ws_bin)
