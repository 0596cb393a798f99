-- uses: week_frame
SELECT service_day, trip_id, count(*) AS stop_count,
       min(stop_sequence) FILTER (observed_ts IS NOT NULL) AS first_observed_sequence,
       max(stop_sequence) FILTER (observed_ts IS NOT NULL) AS last_observed_sequence,
       max(stop_sequence) FILTER (observed_ts <= noon) AS last_passed_sequence
FROM week_frame
GROUP BY service_day, trip_id
