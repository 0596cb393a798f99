-- uses: week_schedule, stations_by_line, board_rejects
WITH polled AS (
    SELECT left(p.station_8d, 7) AS station_id, count(DISTINCT poll_id) AS polls,
           count(DISTINCT poll_id) FILTER (reason IS NULL) AS answered_polls
    FROM board_polls p LEFT JOIN board_rejects USING (poll_id)
    WHERE length(p.station_8d) = 8
    GROUP BY ALL
)
SELECT station_id, scheduled_stops, station_id IN (SELECT station_id FROM stations_by_line) AS listed,
       coalesce(polls, 0) AS polls, coalesce(answered_polls, 0) AS answered_polls,
       coalesce(stored, 0) AS stored_departures
FROM (SELECT station_id, count(*) AS scheduled_stops FROM week_schedule GROUP BY ALL)
LEFT JOIN polled USING (station_id)
LEFT JOIN (SELECT station_id, count(*) AS stored FROM departures GROUP BY ALL) USING (station_id)
