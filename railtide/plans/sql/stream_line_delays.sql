-- uses: newest_observations, february_schedule
SELECT line, time_bucket(INTERVAL 20 MINUTE, expected_ts) AS window_start, count(*) AS observations,
       avg(date_diff('second', scheduled_ts, expected_ts)) AS mean_delay,
       max(date_diff('second', scheduled_ts, expected_ts)) AS max_delay
FROM newest_observations JOIN february_schedule USING (station_id, day_train_num)
WHERE line IS NOT NULL
GROUP BY ALL
