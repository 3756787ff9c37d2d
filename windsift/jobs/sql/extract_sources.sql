WITH filled AS (
    SELECT 'generators' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM farms
    UNION ALL BY NAME
    SELECT 'generator_locations' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM generator_locations
    UNION ALL BY NAME
    SELECT 'locations' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM locations
    UNION ALL BY NAME
    SELECT 'location_stations' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM location_stations
    UNION ALL BY NAME
    SELECT 'stations' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM stations
    UNION ALL BY NAME
    SELECT 'observations' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(ws), NULL, ws) AS ws) FROM observations)
    UNION ALL BY NAME
    SELECT 'forecasts' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(f_ws_mean), NULL, f_ws_mean) AS f_ws_mean) FROM forecasts)
    UNION ALL BY NAME
    SELECT 'meter_readings' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM readings
    UNION ALL BY NAME
    SELECT 'units' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM units
    UNION ALL BY NAME
    SELECT 'acceptances' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(qab), NULL, qab) AS qab) FROM acceptances)
    UNION ALL BY NAME
    SELECT 'constraint_bids' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(cvol), NULL, cvol) AS cvol, if(isnan(vwa_pb), NULL, vwa_pb) AS vwa_pb)
          FROM constraint_bids)
    UNION ALL BY NAME
    SELECT 'settlement_calendar' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM settlement_calendar
)
SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_null
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled)
