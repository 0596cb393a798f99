-- uses: week_frame
SELECT hour(scheduled_ts)::INT AS hour_of_day, (isodow(scheduled_ts) - 1)::INT AS weekday,
       count(*) AS observations, avg(delay) AS mean_delay
FROM week_frame
WHERE delay IS NOT NULL
GROUP BY ALL
