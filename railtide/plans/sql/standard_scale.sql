-- uses: training_selection
SELECT service_day, snapshot_ts, trip_id, stop_id, line,
       coalesce((last_observed_delay - avg(last_observed_delay) OVER own_line)
                / nullif(stddev_pop(last_observed_delay) OVER own_line, 0), 0) AS z_last_observed_delay,
       coalesce((line_station_median_delay - avg(line_station_median_delay) OVER own_line)
                / nullif(stddev_pop(line_station_median_delay) OVER own_line, 0), 0) AS z_line_station_median_delay,
       coalesce((sequence_diff - avg(sequence_diff) OVER own_line)
                / nullif(stddev_pop(sequence_diff) OVER own_line, 0), 0) AS z_sequence_diff,
       coalesce((scheduled_trip_time - avg(scheduled_trip_time) OVER own_line)
                / nullif(stddev_pop(scheduled_trip_time) OVER own_line, 0), 0) AS z_scheduled_trip_time,
       coalesce((rolling_trips_on_line - avg(rolling_trips_on_line) OVER own_line)
                / nullif(stddev_pop(rolling_trips_on_line) OVER own_line, 0), 0) AS z_rolling_trips_on_line,
       coalesce((business_day - avg(business_day) OVER own_line)
                / nullif(stddev_pop(business_day) OVER own_line, 0), 0) AS z_business_day
FROM (SELECT * REPLACE (business_day::INT AS business_day) FROM training_selection)
WINDOW own_line AS (PARTITION BY line)
