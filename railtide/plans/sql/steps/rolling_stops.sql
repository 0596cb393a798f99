-- uses: week_frame, half_hours
SELECT *
FROM week_frame JOIN half_hours USING (service_day)
WHERE first_departure <= snapshot_ts AND snapshot_ts < last_departure
