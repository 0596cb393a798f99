-- uses: week_frame
SELECT service_day, line, count(DISTINCT trip_id) AS runs, count(*) AS scheduled_stops,
       count(*) FILTER (is_matched) AS matched_stops, count(delay) AS observed_stops,
       avg(delay) AS mean_delay, median(delay::DOUBLE) AS median_delay
FROM week_frame
WHERE line IS NOT NULL
GROUP BY ALL
