-- uses: training_selection
WITH vectors AS (
    SELECT *, [last_observed_delay, line_station_median_delay, sequence_diff, scheduled_trip_time,
               rolling_trips_on_line, business_day::INT]::DOUBLE[] AS x
    FROM training_selection
)
SELECT service_day, snapshot_ts, trip_id, stop_id,
       [1::DOUBLE] || x || flatten([[x[i] * x[j] FOR j IN range(i, 7)] FOR i IN range(1, 7)]) AS terms
FROM vectors
