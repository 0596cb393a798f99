-- uses: week_frame, half_hours
SELECT service_day, snapshot_ts, stop_id, count(*) AS scheduled_stops, count(*) FILTER (is_matched) AS matched_stops,
       avg(delay) AS mean_delay, median(delay::DOUBLE) AS median_delay
FROM week_frame JOIN half_hours USING (service_day)
WHERE scheduled_ts BETWEEN snapshot_ts - INTERVAL 30 MINUTE AND snapshot_ts + INTERVAL 5 MINUTE
GROUP BY ALL
