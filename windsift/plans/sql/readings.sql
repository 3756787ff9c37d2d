SELECT * REPLACE (if(isnan(gen_mw), NULL, gen_mw) AS gen_mw) FROM meter_readings
