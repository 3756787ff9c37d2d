SELECT w.gen_id, w.datetime, w.ws, m.gen_mw, g.capacity, w.frcstr_id, w.loc_id, w.station_id
FROM routed_wind w
JOIN meter_series m ON m.gen_id = w.gen_id AND m.datetime = w.datetime
JOIN farms g ON g.gen_id = w.gen_id
