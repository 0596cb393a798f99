-- uses: scored_training_rows
SELECT service_day, snapshot_ts, trip_id, stop_id, tempo, model_id, predicted_delay FROM scored_training_rows
