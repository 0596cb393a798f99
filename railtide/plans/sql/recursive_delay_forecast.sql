-- uses: week_schedule, previous_stop_delay, live_feature_vectors
WITH pairs AS (
    SELECT service_day, line, delay, previous_delay
    FROM previous_stop_delay JOIN week_schedule USING (service_day, trip_id, stop_id)
    WHERE delay BETWEEN -3000 AND 10000 AND previous_delay BETWEEN -3000 AND 10000
), models AS (
    SELECT days.service_day, line, regr_intercept(delay, previous_delay) AS a, regr_slope(delay, previous_delay) AS b
    FROM (SELECT DISTINCT service_day FROM week_schedule) days JOIN pairs ON pairs.service_day < days.service_day
    GROUP BY ALL
    HAVING count(DISTINCT previous_delay) >= 2
), steps AS (
    SELECT *, row_number() OVER (PARTITION BY service_day, trip_id ORDER BY sequence_diff, stop_id)::INT AS step
    FROM live_feature_vectors
)
SELECT service_day, trip_id, stop_id, step,
       pow(b, step) * last_observed_delay + a * list_sum([pow(b, k) FOR k IN range(step)]) AS predicted_delay
FROM steps LEFT JOIN models USING (service_day, line)
