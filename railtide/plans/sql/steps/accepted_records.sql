-- uses: gtfs_feed_scan, feed_tables
SELECT *, field_values[1:key_size] AS record_key
FROM gtfs_feed_scan JOIN feed_tables USING (table_name)
WHERE reject_reason IS NULL
