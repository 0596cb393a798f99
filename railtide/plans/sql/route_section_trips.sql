-- uses: week_schedule
WITH sections AS (
    SELECT service_day, line, stop_id, trip_id AS section_trip_id,
           row_number() OVER (PARTITION BY service_day, trip_id ORDER BY scheduled_ts, stop_id)::INT - 1
               AS section_position
    FROM week_schedule
    QUALIFY trip_id = first(trip_id) OVER (PARTITION BY service_day, line ORDER BY trip_stop_count DESC, trip_id)
)
SELECT service_day, trip_id, stop_id, line, section_trip_id, section_position, scheduled_ts
FROM week_schedule JOIN sections USING (service_day, line, stop_id)
QUALIFY count(*) OVER (PARTITION BY service_day, trip_id) >= 5
