-- uses: winning_records, stored_records
SELECT merged[1] AS trip_id, merged[2] AS stop_id, merged[3] AS arrival_time, merged[4] AS departure_time,
       merged[5] AS stop_sequence, merged[6] AS stop_headsign, merged[7] AS pickup_type,
       merged[8] AS drop_off_type, feed_day
FROM (
    SELECT coalesce(field_values, stored_values) AS merged, feed_day
    FROM stored_records FULL JOIN winning_records USING (table_name, record_key)
    WHERE table_name = 'stop_times'
)
