-- uses: week_frame
SELECT hour(scheduled_ts)::INT AS hour_of_day, line, count(*) AS observations, avg(delay) AS mean_delay
FROM week_frame
WHERE delay IS NOT NULL AND line IS NOT NULL
GROUP BY ALL
