-- uses: typed_stop_times
SELECT 'unreadable_departure_time' AS check_name, count(*) AS rows_checked,
       count(*) - count(departure_seconds) AS rows_failed
FROM typed_stop_times
UNION ALL
SELECT 'unreadable_stop_sequence', count(*), count(*) - count(stop_sequence)
FROM typed_stop_times
UNION ALL
SELECT 'route_without_agency', count(*),
       count(*) - count(*) FILTER (agency_id IN (SELECT agency_id FROM agencies))
FROM routes
UNION ALL
SELECT 'trip_without_route', count(*),
       count(*) - count(*) FILTER (route_id IN (SELECT route_id FROM routes))
FROM trips
UNION ALL
SELECT 'trip_without_calendar', count(*),
       count(*) - count(*) FILTER (service_id IN (SELECT service_id FROM calendars))
FROM trips
UNION ALL
SELECT 'trip_without_stop_times', count(*),
       count(*) - count(*) FILTER (trip_id IN (SELECT trip_id FROM stop_times))
FROM trips
UNION ALL
SELECT 'exception_without_calendar', count(*),
       count(*) - count(*) FILTER (service_id IN (SELECT service_id FROM calendars))
FROM calendar_dates
UNION ALL
SELECT 'stop_time_without_trip', count(*),
       count(*) - count(*) FILTER (trip_id IN (SELECT trip_id FROM trips))
FROM stop_times
UNION ALL
SELECT 'stop_time_without_stop', count(*),
       count(*) - count(*) FILTER (stop_id IN (SELECT stop_id FROM stops))
FROM stop_times
