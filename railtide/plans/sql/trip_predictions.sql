-- uses: scored_live_vectors, week_schedule
SELECT service_day, trip_id, stop_id, v.line, stop_sequence, scheduled_ts, last_observed_delay, model_id,
       CASE WHEN is_predictable THEN predicted_delay END AS predicted_delay
FROM scored_live_vectors v JOIN week_schedule USING (service_day, trip_id, stop_id)
