-- uses: stop_times_enriched
SELECT trip_id, stop_id, departure_time, departure_seconds, stop_sequence, trip_headsign, service_id
FROM stop_times_enriched
WHERE route_short_name = 'C' AND right(stop_id, 7) = '1000017'
  AND departure_seconds BETWEEN 7 * 3600 AND 25 * 3600 + 30 * 60
