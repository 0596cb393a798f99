-- uses: week_frame
SELECT service_day, trip_id, stop_id, route_id, line, direction_id, stop_sequence, scheduled_ts, trip_stop_count,
       is_matched, mission, data_freshness, observed_ts, delay, business_day,
       scheduled_ts <= closed_at AS passed_schedule, observed_ts <= closed_at AS passed_realtime
FROM week_frame
