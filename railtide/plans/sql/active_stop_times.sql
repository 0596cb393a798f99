-- uses: week_frame
SELECT service_day, trip_id, stop_id, line, stop_sequence, scheduled_ts, delay,
       scheduled_ts <= noon AS passed_schedule, observed_ts <= noon AS passed_realtime
FROM week_frame
WHERE noon BETWEEN first_departure AND last_departure
