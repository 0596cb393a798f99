SELECT stop_id, right(stop_id, 7) AS station_id, stop_name,
       CASE WHEN regexp_full_match(stop_lat, '-?[0-9]{1,9}(\.[0-9]+)?') THEN stop_lat::DOUBLE END AS stop_lat,
       CASE WHEN regexp_full_match(stop_lon, '-?[0-9]{1,9}(\.[0-9]+)?') THEN stop_lon::DOUBLE END AS stop_lon,
       parent_station
FROM stops
WHERE starts_with(stop_id, 'StopPoint')
