WITH RECURSIVE links AS (
    SELECT 'g' || gen_id AS a, 'l' || loc_id AS b FROM generator_locations SEMI JOIN generators USING (gen_id)
    UNION
    SELECT 's' || station_id, 'l' || loc_id FROM location_stations
), reached AS (
    SELECT gen_id, 'g' || gen_id AS node FROM generators
    UNION
    SELECT gen_id, b FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = node
)
SELECT r.gen_id, min(g.gen_id) AS group_id, count(*) AS n_generators
FROM reached r
JOIN generators g ON 'g' || g.gen_id = r.node
GROUP BY r.gen_id
