-- uses: headed_lines, feed_tables
WITH complete AS (
    SELECT feed_id, feed_day, true AS is_complete
    FROM feed_lines
    WHERE file_name IN ('calendar.txt', 'calendar_dates.txt', 'trips.txt', 'stops.txt', 'stop_times.txt')
    GROUP BY feed_id, feed_day
    HAVING count(DISTINCT file_name) = 5
), split AS (
    SELECT *,
           [CASE trim(name, '"') WHEN 'date' THEN 'exception_date' ELSE trim(name, '"') END
            FOR name IN string_split(header, ',')] AS names,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM headed_lines JOIN feed_tables USING (file_name) LEFT JOIN complete USING (feed_id, feed_day)
    WHERE line_text <> ''
), mapped AS (
    SELECT *, [fields[list_position(names, name)] FOR name IN column_names] AS in_order FROM split
)
SELECT feed_id, feed_day, table_name, line_no,
       CASE WHEN is_complete IS NULL THEN 'incomplete_download'
            WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'malformed'
            WHEN len(fields) <> len(names) THEN 'malformed'
            WHEN list_count(in_order[1:key_size]) < key_size THEN 'missing_key' END AS reject_reason,
       CASE WHEN reject_reason IS NULL THEN in_order END AS field_values
FROM mapped
