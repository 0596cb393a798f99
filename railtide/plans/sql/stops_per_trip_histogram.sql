-- uses: week_frame
SELECT matched_stops, count(*) AS runs
FROM (SELECT count(*) AS matched_stops FROM week_frame WHERE is_matched GROUP BY service_day, trip_id)
GROUP BY matched_stops
