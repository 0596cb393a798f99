SELECT * REPLACE (CASE WHEN regexp_full_match(direction_id, '-?[0-9]{1,9}') THEN direction_id::INT END AS direction_id)
FROM trips
