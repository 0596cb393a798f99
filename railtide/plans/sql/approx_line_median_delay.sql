-- uses: week_frame
WITH cycles AS (
    SELECT (snapshot_ts - INTERVAL 3 HOUR)::DATE AS service_day, snapshot_ts
    FROM generate_series(TIMESTAMP '2017-02-13 03:00:00', TIMESTAMP '2017-02-20 02:58:00', INTERVAL 2 MINUTE)
         t(snapshot_ts)
)
SELECT service_day, snapshot_ts, line, count(*) AS observations, median(delay::DOUBLE) AS median_delay
FROM week_frame JOIN cycles USING (service_day)
WHERE line IS NOT NULL AND observed_ts > snapshot_ts - INTERVAL 20 MINUTE AND observed_ts <= snapshot_ts
GROUP BY ALL
