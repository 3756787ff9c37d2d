SELECT sett_date, sett_period, count(gen_id) AS n_generators, coalesce(sum(energy), 0) AS energy_mwh
FROM (
    SELECT c.sett_date, c.sett_period, m.gen_id, avg(m.gen_mw) / 2 AS energy
    FROM settlement_calendar c
    LEFT JOIN (SELECT * FROM meter_series WHERE gen_mw IS NOT NULL) m
      ON m.datetime > c.gmt_prd_dtm AND m.datetime <= c.gmt_prd_dtm + INTERVAL 30 MINUTE
    GROUP BY c.sett_date, c.sett_period, m.gen_id
)
GROUP BY sett_date, sett_period
