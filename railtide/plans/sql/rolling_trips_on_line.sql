-- uses: rolling_stops
SELECT service_day, snapshot_ts, line, count(DISTINCT trip_id) AS rolling_trips_on_line, count(*) AS rolling_stop_rows
FROM rolling_stops
WHERE line IS NOT NULL
GROUP BY ALL
