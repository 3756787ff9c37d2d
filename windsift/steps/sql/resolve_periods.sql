SELECT * REPLACE (if(isnan(qab), NULL, qab) AS qab)
FROM acceptances
JOIN settlement_calendar USING (sett_date, sett_period)
