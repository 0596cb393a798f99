-- uses: polled_boards, board_xml_parse
WITH bad_trains AS (
    SELECT poll_id
    FROM board_xml_parse
    WHERE train_num IS NULL OR board_date IS NULL
       OR board_date IS DISTINCT FROM strftime(try_strptime(board_date, '%d/%m/%Y %H:%M'), '%d/%m/%Y %H:%M')
)
SELECT *
FROM (
    SELECT poll_id, station_8d, request_ts,
           CASE WHEN length(station_8d) <> 8 THEN 'bad_station'
                WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'no_payload'
                WHEN NOT is_board AND NOT is_page THEN 'malformed'
                WHEN is_page OR len(trains) = 0 THEN 'no_trains'
                WHEN poll_id IN (FROM bad_trains) THEN 'bad_train' END AS reason
    FROM polled_boards
)
WHERE reason IS NOT NULL
