-- uses: week_schedule
SELECT service_day, trip_id, stop_id, stoptime, trip, stop,
       CASE WHEN stored.station_id IS NOT NULL THEN stored END AS realtime
FROM week_schedule
JOIN stop_times stoptime USING (trip_id, stop_id)
JOIN trips trip USING (trip_id)
JOIN stops stop USING (stop_id)
LEFT JOIN departures stored USING (station_id, day_train_num)
