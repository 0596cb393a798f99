SELECT trip_id, stop_id, departure_time,
       CASE WHEN regexp_full_match(stop_sequence, '-?[0-9]{1,9}') THEN stop_sequence::INT END AS stop_sequence,
       CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN split_part(arrival_time, ':', 1)::INT * 3600 + split_part(arrival_time, ':', 2)::INT * 60
                 + split_part(arrival_time, ':', 3)::INT END AS arrival_seconds,
       CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN split_part(departure_time, ':', 1)::INT * 3600 + split_part(departure_time, ':', 2)::INT * 60
                 + split_part(departure_time, ':', 3)::INT END AS departure_seconds
FROM stop_times
