-- uses: week_schedule
SELECT stop_id, scheduled_ts::DATE AS calendar_day, hour(scheduled_ts)::INT AS hour_of_day, count(*) AS scheduled_stops
FROM week_schedule
GROUP BY ALL
