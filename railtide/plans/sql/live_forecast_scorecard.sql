-- uses: stream_clock_predictions, february_schedule, read_estimates
WITH confirmed AS (
    SELECT service_day, trip_id, stop_id, date_trunc('second', request_ts) AS confirmed_ts,
           date_diff('second', scheduled_ts, observed_ts) AS actual
    FROM february_schedule JOIN read_estimates USING (station_id, day_train_num)
    WHERE precedence = 1 AND observed_ts IS NOT NULL AND freshness <= 120
)
SELECT line, sequence_diff, count(*) AS n_rows, avg(abs(actual - predicted_delay)) AS model_mae,
       avg(abs(actual - board_delay)) AS board_mae, avg(abs(actual - last_observed_delay)) AS naive_mae
FROM stream_clock_predictions JOIN confirmed USING (service_day, trip_id, stop_id)
WHERE predicted_delay IS NOT NULL AND board_delay IS NOT NULL AND confirmed_ts > snapshot_ts
GROUP BY ALL
