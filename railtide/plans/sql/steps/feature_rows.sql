-- uses: week_frame, rolling_stops, rolling_anchors, line_median_delay, line_station_median_delay, rolling_trips_on_line
-- Every stop at noon, and the stops of rolling runs at every half hour.
SELECT service_day, snapshot_ts, trip_id, stop_id, line, mission, direction_id, line_median_delay,
       last_observed_delay, line_station_median_delay, stop_sequence - last_sequence AS sequence_diff,
       date_diff('second', last_scheduled_ts, scheduled_ts) AS scheduled_trip_time,
       rolling_trips_on_line, business_day,
       CASE WHEN observed_ts > snapshot_ts AND observed_ts <= closed_at THEN delay END AS label,
       label - last_observed_delay AS label_ev,
       scheduled_ts > snapshot_ts AS is_pending
FROM (FROM rolling_stops UNION BY NAME SELECT *, noon AS snapshot_ts FROM week_frame)
LEFT JOIN rolling_anchors USING (service_day, snapshot_ts, trip_id)
LEFT JOIN line_median_delay per_line USING (service_day, snapshot_ts, line)
LEFT JOIN line_station_median_delay per_stop USING (service_day, snapshot_ts, line, stop_id)
LEFT JOIN rolling_trips_on_line traffic USING (service_day, snapshot_ts, line)
