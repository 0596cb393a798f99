-- uses: day_range_scan
SELECT *
FROM day_range_scan
WHERE line IN ('C', 'D', 'E', 'H', 'J', 'K', 'L', 'N', 'P', 'R', 'U')
  AND sequence_diff BETWEEN 1 AND 40 AND label BETWEEN -3000 AND 10000
  AND last_observed_delay IS NOT NULL AND isfinite(line_station_median_delay)
  AND scheduled_trip_time IS NOT NULL AND rolling_trips_on_line IS NOT NULL AND business_day IS NOT NULL
