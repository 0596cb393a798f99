SELECT service_id,
       [monday, tuesday, wednesday, thursday, friday, saturday, sunday] AS flags,
       CASE WHEN regexp_full_match(start_date, '[0-9]{8}')
            THEN try_strptime(start_date, '%Y%m%d')::DATE END AS start_date,
       CASE WHEN regexp_full_match(end_date, '[0-9]{8}')
            THEN try_strptime(end_date, '%Y%m%d')::DATE END AS end_date
FROM calendars
