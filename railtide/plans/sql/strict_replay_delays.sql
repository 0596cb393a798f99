-- uses: february_schedule, board_normalize
WITH rolling AS (
    SELECT *
    FROM february_schedule
    JOIN generate_series(TIMESTAMP '2017-02-20', TIMESTAMP '2017-02-20 23:30:00', INTERVAL 30 MINUTE) t(snapshot_ts)
      ON first_departure <= snapshot_ts AND snapshot_ts < last_departure
    WHERE service_day = '2017-02-20'
)
SELECT snapshot_ts, trip_id, stop_id, request_ts, expected_ts,
       date_diff('second', scheduled_ts, expected_ts) AS known_delay, expected_ts <= snapshot_ts AS passed_realtime
FROM rolling r
LEFT JOIN board_normalize o
  ON o.station_id = r.station_id AND o.day_train_num = r.day_train_num AND request_ts <= snapshot_ts
QUALIFY row_number() OVER (PARTITION BY snapshot_ts, trip_id, stop_id
                           ORDER BY request_ts DESC, train_pos, expected_ts DESC) = 1
