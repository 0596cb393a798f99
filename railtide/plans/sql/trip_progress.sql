-- uses: rolling_stops, rolling_anchors
SELECT *
FROM (SELECT service_day, snapshot_ts, trip_id, avg((scheduled_ts <= snapshot_ts)::INT) AS trip_status
      FROM rolling_stops GROUP BY ALL)
LEFT JOIN rolling_anchors USING (service_day, snapshot_ts, trip_id)
