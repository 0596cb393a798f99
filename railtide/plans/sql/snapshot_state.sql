-- uses: week_frame
SELECT service_day, trip_id, stop_id, scheduled_ts <= noon AS passed_schedule,
       date_diff('second', observed_ts, noon) AS age_seconds, observed_ts <= noon AS passed_realtime,
       CASE WHEN observed_ts <= noon THEN delay END AS observed_delay,
       CASE WHEN observed_ts > noon THEN delay END AS expected_delay,
       avg((scheduled_ts <= noon)::INT) OVER (PARTITION BY service_day, trip_id) AS trip_status
FROM week_frame
