-- uses: week_frame
SELECT service_day, dimension, dimension_value, count(*) AS scheduled_stops,
       count(*) FILTER (is_matched) AS matched_stops, avg(is_matched::INT) AS ratio
FROM (UNPIVOT week_frame ON line, stop_id INTO NAME dimension VALUE dimension_value)
GROUP BY ALL
