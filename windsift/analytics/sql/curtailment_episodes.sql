SELECT bmu_id, min(gmt_prd_dtm) AS episode_start, max(gmt_prd_dtm) + INTERVAL 30 MINUTE AS episode_end,
       count(DISTINCT gmt_prd_dtm) AS n_periods, -sum(qab) AS volume_mwh
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY bmu_id ORDER BY gmt_prd_dtm) AS episode
    FROM (
        SELECT *,
               gmt_prd_dtm - lag(gmt_prd_dtm) OVER (PARTITION BY bmu_id ORDER BY gmt_prd_dtm)
                   > INTERVAL 30 MINUTE AS starts
        FROM accepted_bids
    )
)
GROUP BY bmu_id, episode
