-- uses: typed_calendars
SELECT service_day, service_id, isodow(service_day) <= 5 AS business_day
FROM typed_calendars c,
     (SELECT unnest(generate_series(DATE '2017-01-01', DATE '2017-07-01', INTERVAL 1 DAY))::DATE AS service_day)
WHERE (service_day BETWEEN start_date AND end_date AND flags[isodow(service_day)] = '1'
       OR (service_id, strftime(service_day, '%Y%m%d'), '1') IN (FROM calendar_dates))
  AND (service_id, strftime(service_day, '%Y%m%d'), '2') NOT IN (FROM calendar_dates)
