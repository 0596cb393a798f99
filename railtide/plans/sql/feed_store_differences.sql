-- uses: winning_records, stored_records
SELECT *
FROM (
    SELECT table_name, array_to_string(record_key, '|') AS record_key, unnest(column_names) AS column_name,
           unnest(stored_values) AS stored_value, unnest(field_values) AS feed_value
    FROM stored_records JOIN winning_records USING (table_name, record_key)
)
WHERE stored_value IS DISTINCT FROM feed_value
