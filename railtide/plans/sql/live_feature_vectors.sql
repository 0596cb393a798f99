-- uses: week_frame, line_station_median_delay, rolling_trips_on_line
WITH anchors AS (
    SELECT service_day, noon AS snapshot_ts, trip_id, stop_sequence AS last_sequence,
           scheduled_ts AS last_scheduled_ts, delay AS last_observed_delay
    FROM week_frame
    WHERE stop_sequence IS NOT NULL AND observed_ts <= noon
    QUALIFY row_number() OVER (PARTITION BY service_day, trip_id ORDER BY stop_sequence DESC, stop_id DESC) = 1
)
SELECT service_day, trip_id, stop_id, line, last_observed_delay, line_station_median_delay,
       stop_sequence - last_sequence AS sequence_diff,
       date_diff('second', last_scheduled_ts, scheduled_ts) AS scheduled_trip_time,
       CASE WHEN line IS NOT NULL THEN coalesce(traffic.rolling_trips_on_line, 0) END AS rolling_trips_on_line,
       business_day, line_station_median_delay IS NOT NULL AS is_predictable
FROM week_frame
JOIN anchors USING (service_day, trip_id)
LEFT JOIN line_station_median_delay per_stop USING (service_day, snapshot_ts, line, stop_id)
LEFT JOIN rolling_trips_on_line traffic USING (service_day, snapshot_ts, line)
WHERE stop_sequence > last_sequence
