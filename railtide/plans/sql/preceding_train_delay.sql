-- uses: week_frame
SELECT f.service_day, f.trip_id, f.stop_id, a.trip_id AS ahead_trip_id, a.delay AS ahead_delay,
       date_diff('second', a.observed_ts, f.scheduled_ts) AS gap_seconds
FROM week_frame f
LEFT JOIN week_frame a
  ON a.service_day = f.service_day AND a.stop_id = f.stop_id AND a.line = f.line
 AND a.direction_id = f.direction_id AND a.trip_id <> f.trip_id AND a.observed_ts <= f.scheduled_ts
QUALIFY row_number() OVER (PARTITION BY f.service_day, f.trip_id, f.stop_id
                           ORDER BY a.observed_ts DESC, a.trip_id DESC) = 1
