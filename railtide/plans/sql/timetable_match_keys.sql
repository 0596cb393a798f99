-- uses: week_schedule
SELECT service_day, trip_id, stop_id, station_id, substr(trip_id, 6, 6) AS train_num, day_train_num,
       count(*) OVER (PARTITION BY station_id, day_train_num) AS key_rows
FROM week_schedule
