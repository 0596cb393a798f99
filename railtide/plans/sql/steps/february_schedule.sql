-- uses: services_on_day, typed_trips, typed_stop_times
-- The scheduled stops of the days around the stored departures and polls.
SELECT service_day, trip_id, stop_id, route_id, nullif(route_short_name, 'Unknown') AS line, direction_id,
       stop_sequence, service_day + to_seconds(departure_seconds) AS scheduled_ts,
       count(*) OVER run AS trip_stop_count,
       service_day + to_seconds(min(departure_seconds) OVER run) AS first_departure,
       service_day + to_seconds(max(departure_seconds) OVER run) AS last_departure,
       right(stop_id, 7) AS station_id,
       strftime(service_day, '%Y%m%d') || '_' || substr(trip_id, 6, 6) AS day_train_num
FROM typed_stop_times
JOIN stops USING (stop_id)
JOIN typed_trips USING (trip_id)
JOIN routes USING (route_id)
JOIN agencies USING (agency_id)
JOIN services_on_day USING (service_id)
WHERE departure_seconds IS NOT NULL AND service_day BETWEEN '2017-02-12' AND '2017-02-22'
WINDOW run AS (PARTITION BY service_day, trip_id)
