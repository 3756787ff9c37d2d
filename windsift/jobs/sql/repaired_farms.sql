SELECT f.* REPLACE (coalesce(c.plateau_mw, f.capacity) AS capacity, coalesce(n.bmu_id, f.gen_name) AS gen_name)
FROM farms f
LEFT JOIN capacity_audit c ON c.gen_id = f.gen_id
LEFT JOIN (
    SELECT a.gen_id, min(u.bmu_id) AS bmu_id
    FROM (SELECT *, (SELECT padding FROM white_space) AS padding FROM unit_name_audit) a
    JOIN units u
        ON lower(regexp_replace(a.gen_name, padding, '', 'g')) = lower(regexp_replace(u.bmu_id, padding, '', 'g'))
    WHERE regexp_replace(a.gen_name, padding, '', 'g') <> ''
    GROUP BY a.gen_id
    HAVING count(DISTINCT u.bmu_id) = 1
) n ON n.gen_id = f.gen_id
