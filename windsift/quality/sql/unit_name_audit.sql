SELECT gen_id, gen_name,
       CASE WHEN gen_name IS NULL THEN 'unnamed' WHEN bmu_id IS NULL THEN 'unknown' ELSE 'near_match' END AS finding,
       bmu_id, (SELECT count(DISTINCT datetime) FROM curtailed_periods c WHERE c.bmu_id = n.bmu_id) AS n_curtailed
FROM (
    SELECT gen_id, gen_name, min(bmu_id) AS bmu_id
    FROM (SELECT *, (SELECT padding FROM white_space) AS padding FROM farms)
    LEFT JOIN units
        ON lower(regexp_replace(gen_name, padding, '', 'g')) = lower(regexp_replace(bmu_id, padding, '', 'g'))
    WHERE end_date IS NULL OR end_date > (SELECT run_time FROM run)
    GROUP BY gen_id, gen_name
    HAVING count(*) FILTER (gen_name = bmu_id) = 0
) n
