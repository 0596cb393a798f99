SELECT * REPLACE (string_split(column_names, ' ') AS column_names)
FROM (VALUES
    ('agency.txt', 'agencies', 1, 'agency_id agency_name agency_url agency_timezone agency_lang'),
    ('routes.txt', 'routes', 1, 'route_id agency_id route_short_name route_long_name route_desc route_type '
                                || 'route_url route_color route_text_color'),
    ('trips.txt', 'trips', 1, 'trip_id route_id service_id trip_headsign direction_id block_id'),
    ('stop_times.txt', 'stop_times', 2, 'trip_id stop_id arrival_time departure_time stop_sequence '
                                        || 'stop_headsign pickup_type drop_off_type'),
    ('stops.txt', 'stops', 1, 'stop_id stop_name stop_desc stop_lat stop_lon zone_id stop_url location_type '
                              || 'parent_station'),
    ('calendar.txt', 'calendars', 1, 'service_id monday tuesday wednesday thursday friday saturday sunday '
                                     || 'start_date end_date'),
    ('calendar_dates.txt', 'calendar_dates', 3, 'service_id exception_date exception_type')
) t(file_name, table_name, key_size, column_names)
