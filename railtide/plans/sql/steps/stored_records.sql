-- uses: feed_tables
SELECT table_name, stored_values[1:key_size] AS record_key, stored_values
FROM (
    SELECT 'agencies' AS table_name, [*COLUMNS(*)] AS stored_values FROM agencies
    UNION ALL SELECT 'routes' AS table_name, [*COLUMNS(*)] AS stored_values FROM routes
    UNION ALL SELECT 'trips' AS table_name, [*COLUMNS(*)] AS stored_values FROM trips
    UNION ALL SELECT 'stop_times' AS table_name, [*COLUMNS(*)] AS stored_values FROM stop_times
    UNION ALL SELECT 'stops' AS table_name, [*COLUMNS(*)] AS stored_values FROM stops
    UNION ALL SELECT 'calendars' AS table_name, [*COLUMNS(*)] AS stored_values FROM calendars
    UNION ALL SELECT 'calendar_dates' AS table_name, [*COLUMNS(*)] AS stored_values FROM calendar_dates
) JOIN feed_tables USING (table_name)
