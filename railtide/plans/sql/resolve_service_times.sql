-- uses: typed_stop_times
SELECT trip_id, stop_id,
       DATE '2017-03-25' + to_seconds(arrival_seconds) AS arrival_ts,
       DATE '2017-03-25' + to_seconds(departure_seconds) AS departure_ts,
       (departure_seconds - arrival_seconds)::BIGINT AS dwell_seconds
FROM typed_stop_times
