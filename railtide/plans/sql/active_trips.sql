-- uses: week_schedule
SELECT DISTINCT service_day, trip_id, line, first_departure, last_departure
FROM week_schedule
WHERE service_day + INTERVAL 12 HOUR BETWEEN first_departure AND last_departure
