-- uses: week_frame, trip_observation_bounds
SELECT service_day, trip_id, stop_id, stop_sequence,
       coalesce(stop_sequence <= last_passed_sequence, false) AS is_passed,
       coalesce(stop_sequence > last_passed_sequence, false) AS to_predict
FROM week_frame JOIN trip_observation_bounds USING (service_day, trip_id)
WHERE stop_sequence IS NOT NULL
