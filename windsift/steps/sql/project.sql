SELECT loc_id, target_datetime AS datetime, frcst_datetime, if(isnan(f_ws_mean), NULL, f_ws_mean) AS ws FROM forecasts
