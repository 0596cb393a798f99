-- uses: typed_stop_times, trips_enriched
SELECT trip_id, stop_id, departure_time, departure_seconds, stop_sequence, trip_headsign, direction_id,
       stop_name, route_id, route_short_name, agency_name, service_id, start_date, end_date
FROM typed_stop_times JOIN trips_enriched USING (trip_id) JOIN stops USING (stop_id)
