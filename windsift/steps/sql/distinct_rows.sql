SELECT DISTINCT * FROM generator_locations
