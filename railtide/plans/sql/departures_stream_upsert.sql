-- uses: competing_departures
SELECT * EXCLUDE (request_ts, poll_id, train_pos, expected_ts)
FROM competing_departures
QUALIFY row_number() OVER (PARTITION BY station_id, day_train_num
                           ORDER BY request_ts DESC NULLS LAST, poll_id IS NULL,
                                    train_pos, expected_ts DESC, poll_id) = 1
