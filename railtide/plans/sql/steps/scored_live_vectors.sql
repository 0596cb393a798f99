-- uses: live_feature_vectors, latest_model
WITH weighted AS (
    SELECT *, [coefficients[i] * CASE features[i]
               WHEN 'last_observed_delay' THEN last_observed_delay
               WHEN 'line_station_median_delay' THEN line_station_median_delay
               WHEN 'sequence_diff' THEN sequence_diff
               WHEN 'scheduled_trip_time' THEN scheduled_trip_time
               WHEN 'rolling_trips_on_line' THEN rolling_trips_on_line
               WHEN 'business_day' THEN business_day::INT
           END FOR i IN range(1, len(features) + 1)] AS terms
    FROM live_feature_vectors LEFT JOIN latest_model USING (line)
)
SELECT *, CASE WHEN list_count(terms) = len(features) AND len(features) = len(coefficients)
               THEN nullif(intercept + coalesce(list_sum(terms), 0), 'NaN') END AS predicted_delay
FROM weighted
