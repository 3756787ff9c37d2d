SELECT *,
       CASE WHEN regexp_full_match(metered_datetime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(metered_datetime, '%Y-%m-%d %H:%M:%S') END AS datetime
FROM readings
