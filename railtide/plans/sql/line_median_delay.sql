-- uses: week_frame, half_hours
SELECT service_day, snapshot_ts, line, count(*) AS observations,
       median(delay::DOUBLE) AS line_median_delay
FROM week_frame JOIN half_hours USING (service_day)
WHERE line IS NOT NULL AND observed_ts > snapshot_ts - INTERVAL 20 MINUTE AND observed_ts <= snapshot_ts
GROUP BY ALL
