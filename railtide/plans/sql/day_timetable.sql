-- uses: week_schedule
SELECT service_day, trip_id, stop_id, route_id, line, direction_id, stop_sequence, scheduled_ts, trip_stop_count
FROM week_schedule
