SELECT TIMESTAMP '2011-04-01 00:00:00' AS run_time
