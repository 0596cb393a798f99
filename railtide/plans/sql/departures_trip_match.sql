-- uses: february_schedule
SELECT station_id, day_train_num, count(s.trip_id) AS candidates,
       CASE candidates WHEN 0 THEN 'unscheduled' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS match_status,
       CASE WHEN candidates = 1 THEN min(s.trip_id) END AS trip_id,
       CASE WHEN candidates = 1 THEN min(s.stop_id) END AS stop_id,
       CASE WHEN candidates = 1 THEN min(s.scheduled_ts) END AS scheduled_ts
FROM departures LEFT JOIN february_schedule s USING (station_id, day_train_num)
GROUP BY station_id, day_train_num
