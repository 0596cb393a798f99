-- uses: board_rejects, board_normalize
SELECT time_bucket(INTERVAL 2 MINUTE, p.request_ts) AS window_start, count(*) AS polls,
       count(reason) AS rejected_polls,
       count(DISTINCT p.station_8d) FILTER (reason IS NULL) AS responding_stations,
       coalesce(sum(trains), 0)::BIGINT AS observations
FROM (SELECT DISTINCT poll_id, station_8d, request_ts FROM board_polls) p
LEFT JOIN board_rejects USING (poll_id)
LEFT JOIN (SELECT poll_id, count(*) AS trains FROM board_normalize GROUP BY poll_id) USING (poll_id)
GROUP BY window_start
