-- uses: competing_departures, stations_by_line
SELECT * EXCLUDE (request_ts, poll_id, train_pos, expected_ts)
FROM competing_departures
WHERE poll_id IS NULL OR station_8d IN (SELECT station_8d FROM stations_by_line)
QUALIFY row_number() OVER (PARTITION BY station_id, day_train_num
                           ORDER BY request_ts DESC NULLS LAST, poll_id IS NULL,
                                    train_pos, expected_ts DESC, poll_id) = 1
