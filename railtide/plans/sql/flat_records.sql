-- uses: week_schedule
WITH flat AS (
    SELECT service_day, COLUMNS(stoptime.*) AS 'stoptime_\0', COLUMNS(trip.*) AS 'trip_\0',
           COLUMNS(stop.*) AS 'stop_\0', COLUMNS(stored.*) AS 'realtime_\0'
    FROM week_schedule s
    JOIN stop_times stoptime ON stoptime.trip_id = s.trip_id AND stoptime.stop_id = s.stop_id
    JOIN trips trip ON trip.trip_id = s.trip_id
    JOIN stops stop ON stop.stop_id = s.stop_id
    JOIN departures stored ON stored.station_id = s.station_id AND stored.day_train_num = s.day_train_num
), known AS (
    SELECT service_day, stoptime_trip_id, stoptime_stop_id,
           nullif(COLUMNS(* EXCLUDE (service_day, stoptime_trip_id, stoptime_stop_id)), 'Unknown')
    FROM flat
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(stoptime_stop_sequence, '-?[0-9]{1,9}') THEN stoptime_stop_sequence::INT END
        AS stoptime_stop_sequence,
    CASE WHEN regexp_full_match(realtime_data_freshness, '-?[0-9]{1,9}') THEN realtime_data_freshness::BIGINT END
        AS realtime_data_freshness
)
FROM known
