SELECT * EXCLUDE (f_ws_mean), frcst_datetime + INTERVAL 6 HOUR AS horizon_end FROM forecasts
