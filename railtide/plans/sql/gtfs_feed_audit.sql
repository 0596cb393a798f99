-- uses: feed_tables, gtfs_feed_scan, accepted_records
WITH foreign_keys(table_name, position, target) AS (
    VALUES ('routes', 2, 'agencies'), ('trips', 2, 'routes'), ('trips', 3, 'calendars'),
           ('stop_times', 1, 'trips'), ('stop_times', 2, 'stops'), ('calendar_dates', 1, 'calendars')
), orphaned AS (
    SELECT r.feed_id, r.feed_day, r.table_name, count(DISTINCT r.line_no) AS orphans
    FROM (SELECT *, field_values[position] AS id FROM accepted_records JOIN foreign_keys USING (table_name)) r
    ANTI JOIN accepted_records t
      ON t.feed_id = r.feed_id AND t.feed_day = r.feed_day AND t.table_name = r.target AND t.record_key[1] = r.id
    WHERE r.id IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT feed_id, feed_day, table_name, count(field_values) AS accepted, count(reject_reason) AS rejected,
           count(field_values) - count(DISTINCT field_values[1:key_size]) AS repeated_keys
    FROM gtfs_feed_scan JOIN feed_tables USING (table_name)
    GROUP BY feed_id, feed_day, table_name
)
SELECT feed_id, feed_day, table_name, list_contains(files, file_name) AS file_present,
       coalesce(accepted, 0) AS accepted, coalesce(rejected, 0) AS rejected,
       coalesce(repeated_keys, 0) AS repeated_keys, coalesce(orphans, 0) AS orphans
FROM (FROM (SELECT feed_id, feed_day, list(DISTINCT file_name) AS files FROM feed_lines GROUP BY ALL), feed_tables)
LEFT JOIN counted USING (feed_id, feed_day, table_name)
LEFT JOIN orphaned USING (feed_id, feed_day, table_name)
