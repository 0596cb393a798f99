WITH entries AS (
    SELECT regexp_extract(file_name, '^stations_(all|responding|top|scheduled)\.csv$', 1) AS list_name,
           trim(unnest(string_split(line_text, ',')), ' ') AS station_code
    FROM feed_lines
    WHERE list_name <> ''
)
SELECT DISTINCT list_name, station_code, left(station_code, 7) AS station_id
FROM entries
WHERE regexp_full_match(station_code, '[0-9]{7,8}')
