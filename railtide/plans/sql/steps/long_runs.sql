-- uses: week_frame
SELECT service_day, trip_id, avg(delay) AS mean_delay, max(delay) AS max_delay
FROM week_frame
GROUP BY service_day, trip_id
HAVING count(delay) FILTER (stop_sequence = 15) > 0
