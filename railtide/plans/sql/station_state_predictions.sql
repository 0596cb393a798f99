-- uses: live_feature_vectors, station_recent_delay, latest_model, trip_predictions
WITH weighted AS (
    SELECT *, [coefficients[i] * CASE features[i]
               WHEN 'last_observed_delay' THEN last_observed_delay
               WHEN 'line_station_median_delay' THEN median_delay
               WHEN 'sequence_diff' THEN sequence_diff
               WHEN 'scheduled_trip_time' THEN scheduled_trip_time
               WHEN 'rolling_trips_on_line' THEN rolling_trips_on_line
               WHEN 'business_day' THEN business_day::INT
           END FOR i IN range(1, len(features) + 1)] AS terms
    FROM live_feature_vectors
    LEFT JOIN (FROM station_recent_delay WHERE snapshot_ts::TIME = '12:00:00') USING (service_day, stop_id)
    LEFT JOIN latest_model USING (line)
)
SELECT service_day, trip_id, stop_id, w.line, coalesce(scheduled_stops, 0) AS scheduled_stops,
       coalesce(matched_stops, 0) AS matched_stops, mean_delay, median_delay, line_station_median_delay, w.model_id,
       CASE WHEN median_delay IS NOT NULL AND list_count(terms) = len(features) AND len(features) = len(coefficients)
            THEN intercept + coalesce(list_sum(terms), 0) END AS predicted_delay,
       as_trained.predicted_delay AS default_predicted_delay
FROM weighted w JOIN trip_predictions as_trained USING (service_day, trip_id, stop_id)
