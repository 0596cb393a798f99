-- uses: feed_tables, winning_records, stored_records
SELECT table_name, count(stored_values) AS rows_before,
       count(field_values) FILTER (stored_values IS NULL) AS inserted,
       count(field_values) FILTER (stored_values IS NOT NULL AND stored_values IS DISTINCT FROM field_values)
           AS updated,
       count(field_values) FILTER (stored_values IS NOT DISTINCT FROM field_values) AS unchanged,
       count(record_key) AS rows_after
FROM feed_tables
LEFT JOIN (FROM stored_records FULL JOIN winning_records USING (table_name, record_key)) USING (table_name)
GROUP BY table_name
