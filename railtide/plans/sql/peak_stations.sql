-- uses: station_hourly_stops
SELECT stop_id, peak_stops, quantile_cont(peak_stops::DOUBLE, 0.8) OVER () AS threshold
FROM (SELECT stop_id, max(scheduled_stops) AS peak_stops FROM station_hourly_stops GROUP BY stop_id)
QUALIFY peak_stops > threshold + 1e-9
