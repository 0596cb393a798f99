SELECT DISTINCT route_short_name AS line, stop_id, stop_name
FROM stops JOIN stop_times USING (stop_id) JOIN trips USING (trip_id) JOIN routes USING (route_id)
WHERE starts_with(stop_id, 'StopPoint') AND route_short_name IS NOT NULL
