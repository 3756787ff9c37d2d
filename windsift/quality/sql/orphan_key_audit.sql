SELECT link, count(r.link) AS n_rows, count(r.link) - count(value) AS n_null,
       count(value) FILTER (NOT found) AS n_orphan_rows, count(DISTINCT value) FILTER (NOT found) AS n_orphan_keys
FROM (
    SELECT 'meter_readings.gen_id' AS link, CAST(gen_id AS VARCHAR) AS value,
           gen_id IN (SELECT gen_id FROM generators) AS found FROM meter_readings
    UNION ALL
    SELECT 'generator_locations.gen_id', gen_id, gen_id IN (SELECT gen_id FROM generators) FROM generator_locations
    UNION ALL
    SELECT 'generator_locations.loc_id', loc_id, loc_id IN (SELECT loc_id FROM locations) FROM generator_locations
    UNION ALL
    SELECT 'forecasts.loc_id', loc_id, loc_id IN (SELECT loc_id FROM locations) FROM forecasts
    UNION ALL
    SELECT 'location_stations.station_id', station_id, station_id IN (SELECT stnum FROM stations)
    FROM location_stations
    UNION ALL
    SELECT 'observations.stnum', stnum, stnum IN (SELECT stnum FROM stations) FROM observations
    UNION ALL
    SELECT 'generators.gen_name', gen_name, gen_name IN (SELECT bmu_id FROM units) FROM generators
    UNION ALL
    SELECT 'acceptances.bmu_id', bmu_id, bmu_id IN (SELECT bmu_id FROM units) FROM acceptances
    UNION ALL
    SELECT 'constraint_bids.bmu_id', bmu_id, bmu_id IN (SELECT bmu_id FROM units) FROM constraint_bids
) r
RIGHT JOIN unnest([
    'meter_readings.gen_id', 'generator_locations.gen_id', 'generator_locations.loc_id', 'forecasts.loc_id',
    'location_stations.station_id', 'observations.stnum', 'generators.gen_name', 'acceptances.bmu_id',
    'constraint_bids.bmu_id'
]) links(link) USING (link)
GROUP BY link
