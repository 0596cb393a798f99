-- uses: week_frame
SELECT service_day, count(DISTINCT trip_id) AS trips, count(*) AS stop_times,
       count(*) FILTER (is_matched) AS matched_stop_times
FROM week_frame
GROUP BY service_day
