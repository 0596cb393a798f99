-- uses: competing_departures
-- Every stored or polled estimate with its passage, if readable, and its precedence among those of its key.
SELECT station_id, day_train_num, request_ts,
       CASE WHEN regexp_full_match(data_freshness, '-?[0-9]{1,9}') THEN data_freshness::INT END AS freshness,
       CASE WHEN freshness IS NOT NULL AND regexp_full_match(expected_passage_day, '[0-9]{8}')
                 AND regexp_full_match(expected_passage_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(expected_passage_day, '%Y%m%d') + expected_passage_time::INTERVAL END AS observed_ts,
       row_number() OVER (PARTITION BY station_id, day_train_num
                          ORDER BY request_ts DESC NULLS LAST, poll_id IS NULL,
                                   train_pos, expected_ts DESC, poll_id) AS precedence
FROM competing_departures
