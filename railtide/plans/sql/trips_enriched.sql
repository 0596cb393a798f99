-- uses: typed_trips, typed_calendars
SELECT trip_id, trip_headsign, direction_id, service_id, start_date, end_date,
       route_id, route_short_name, route_long_name, agency_id, agency_name
FROM typed_trips JOIN typed_calendars USING (service_id) JOIN routes USING (route_id) JOIN agencies USING (agency_id)
