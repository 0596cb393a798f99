-- uses: board_normalize
SELECT *, try_strptime(request_day || ' ' || request_time, '%Y%m%d %H:%M:%S') AS request_ts FROM departures
UNION ALL BY NAME
SELECT * REPLACE (strftime(expected_passage_day, '%Y%m%d') AS expected_passage_day,
                  data_freshness::TEXT AS data_freshness),
       strftime(request_ts, '%Y%m%d') AS request_day, strftime(request_ts, '%H:%M:%S') AS request_time
FROM board_normalize
