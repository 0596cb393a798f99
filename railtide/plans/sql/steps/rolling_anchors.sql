-- uses: rolling_stops
SELECT service_day, snapshot_ts, trip_id, stop_id AS last_stop_id, stop_sequence AS last_sequence,
       scheduled_ts AS last_scheduled_ts, delay AS last_observed_delay
FROM rolling_stops
WHERE stop_sequence IS NOT NULL AND observed_ts <= snapshot_ts
QUALIFY row_number() OVER (PARTITION BY snapshot_ts, trip_id ORDER BY stop_sequence DESC, stop_id DESC) = 1
