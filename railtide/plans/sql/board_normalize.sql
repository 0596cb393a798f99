-- uses: board_xml_parse, board_rejects
WITH timed AS (
    SELECT *, try_strptime(board_date, '%d/%m/%Y %H:%M') AS expected_ts,
           (expected_ts - INTERVAL 3 HOUR)::DATE AS expected_passage_day
    FROM board_xml_parse ANTI JOIN board_rejects USING (poll_id)
)
SELECT poll_id, strftime(expected_passage_day, '%Y%m%d') || '_' || train_num AS day_train_num,
       left(station_8d, 7) AS station_id, station_8d, train_pos, train_num, miss, term, etat, board_date,
       request_ts, expected_ts, expected_passage_day,
       printf('%02d:%02d:00', date_diff('hour', expected_passage_day::TIMESTAMP, expected_ts), minute(expected_ts))
           AS expected_passage_time,
       date_diff('microsecond', request_ts, expected_ts) // 1000000 AS data_freshness
FROM timed
QUALIFY train_pos = min(train_pos) OVER (PARTITION BY poll_id, expected_passage_day, train_num)
