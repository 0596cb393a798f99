-- uses: headed_lines
WITH flags AS (
    SELECT string_split(header, ';') AS names, string_split(line_text, ';') AS fields,
           fields[list_position(names, 'code_uic')] AS station_8d,
           unnest(['C', 'D', 'E', 'H', 'J', 'K', 'N', 'P', 'U']) AS line
    FROM headed_lines
    WHERE file_name = 'station_lines.csv'
)
SELECT station_8d, left(station_8d, 7) AS station_id, string_agg(DISTINCT line, ',' ORDER BY line) AS line_names
FROM flags
WHERE len(names) = len(fields) AND regexp_full_match(station_8d, '[0-9]{8}')
  AND fields[list_position(names, line)] <> ''
GROUP BY station_8d
