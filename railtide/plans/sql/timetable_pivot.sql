-- uses: epoch_schedule
SELECT service_day, trip_id, route_id, list(stop_id ORDER BY stop_id) AS stop_ids,
       list("time" ORDER BY stop_id) AS stop_epochs
FROM (SELECT DISTINCT service_day, route_id, trip_id FROM epoch_schedule)
JOIN (SELECT DISTINCT service_day, route_id, stop_id FROM epoch_schedule) USING (service_day, route_id)
LEFT JOIN epoch_schedule USING (service_day, route_id, trip_id, stop_id)
GROUP BY service_day, trip_id, route_id
