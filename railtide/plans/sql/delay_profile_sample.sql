-- uses: week_frame, long_runs, most_delayed_trips
WITH chosen AS (
    (SELECT 'long' AS sample_name, service_day, trip_id FROM long_runs ORDER BY ALL LIMIT 200)
    UNION ALL
    (SELECT 'high_mean', service_day, trip_id FROM most_delayed_trips WHERE high_mean ORDER BY ALL LIMIT 50)
    UNION ALL
    (SELECT 'high_max', service_day, trip_id FROM most_delayed_trips WHERE high_max ORDER BY ALL LIMIT 50)
)
SELECT sample_name, service_day, trip_id, stop_id, stop_sequence, delay
FROM chosen JOIN week_frame USING (service_day, trip_id)
WHERE stop_sequence BETWEEN 0 AND 18
