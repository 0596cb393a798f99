-- uses: typed_calendars, services_on_day
SELECT service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday, typed.start_date, typed.end_date,
       service_id IN (SELECT service_id FROM services_on_day WHERE service_day = '2017-02-15') AS runs_on_day
FROM calendars JOIN typed_calendars typed USING (service_id)
