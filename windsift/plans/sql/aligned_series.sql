SELECT *
FROM all_pairs
QUALIFY dense_rank() OVER (
    PARTITION BY gen_id
    ORDER BY frcstr_id DESC NULLS LAST, loc_id DESC NULLS LAST, station_id DESC NULLS LAST
) = 1
