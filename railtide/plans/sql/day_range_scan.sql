SELECT service_day, snapshot_ts, trip_id, stop_id, line, mission, direction_id, line_median_delay,
       last_observed_delay, line_station_median_delay, sequence_diff, scheduled_trip_time,
       rolling_trips_on_line, business_day, label
FROM training_rows
WHERE tempo = 30 AND service_day BETWEEN '2017-01-01' AND '2017-07-01'
