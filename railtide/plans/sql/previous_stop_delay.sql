-- uses: week_frame
SELECT f.service_day, f.trip_id, f.stop_id, f.stop_sequence, f.delay,
       arg_max(p.delay, p.stop_id) AS previous_delay, arg_max(p.scheduled_ts, p.stop_id) AS previous_scheduled_ts
FROM week_frame f
LEFT JOIN week_frame p
  ON p.service_day = f.service_day AND p.trip_id = f.trip_id AND p.stop_sequence = f.stop_sequence - 1
 AND p.stop_sequence >= 0 AND p.delay IS NOT NULL
GROUP BY ALL
