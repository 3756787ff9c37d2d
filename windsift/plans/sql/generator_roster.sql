SELECT g.gen_id, g.gen_name,
       regexp_replace(g.gen_full_name, (SELECT padding FROM white_space), '', 'g') AS gen_full_name,
       g.capacity, m.frcstr_id, c.*
FROM farms g
JOIN (SELECT DISTINCT * FROM generator_locations) m ON m.gen_id = g.gen_id
JOIN location_catalog c ON c.loc_id = m.loc_id
WHERE g.gen_id IN (SELECT gen_id FROM active_generators)
