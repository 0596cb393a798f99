-- uses: training_selection, predict_delays
SELECT *
FROM training_selection JOIN predict_delays USING (service_day, snapshot_ts, trip_id, stop_id)
WHERE tempo = 30 AND predicted_delay IS NOT NULL
