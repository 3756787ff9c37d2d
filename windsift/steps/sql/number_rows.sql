SELECT *, row_number() OVER (PARTITION BY stnum ORDER BY datetime, seq) AS row_no
FROM observed_wind
WHERE datetime IS NOT NULL
