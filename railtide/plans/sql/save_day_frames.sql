-- uses: week_frame
SELECT service_day, count(trip_id) AS added_stops, 0 AS removed_stops, 0 AS changed_stops,
       count(trip_id) AS scheduled_stops, count(delay) AS observed_stops, avg(delay) AS mean_delay
FROM (SELECT unnest(generate_series(DATE '2017-02-13', DATE '2017-02-19', INTERVAL 1 DAY))::DATE AS service_day)
LEFT JOIN week_frame USING (service_day)
GROUP BY service_day
