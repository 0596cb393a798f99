-- uses: polled_boards
WITH listed AS (
    SELECT poll_id, station_8d, request_ts, generate_subscripts(trains, 1)::INT - 1 AS train_pos,
           replace(unnest(trains), '&amp;', '&') AS train
    FROM polled_boards
    WHERE is_board
)
SELECT poll_id, train_pos, station_8d, request_ts,
       nullif(regexp_extract(train, '<date[^>/]*>\s*([^<]*?)\s*</date>', 1), '') AS board_date,
       nullif(regexp_extract(train, '<date mode="([^"]*)"', 1), '') AS date_mode,
       nullif(regexp_extract(train, '<num>\s*([^<]*?)\s*</num>', 1), '') AS train_num,
       nullif(regexp_extract(train, '<miss>\s*([^<]*?)\s*</miss>', 1), '') AS miss,
       nullif(regexp_extract(train, '<term>\s*([^<]*?)\s*</term>', 1), '') AS term,
       nullif(regexp_extract(train, '<etat>\s*([^<]*?)\s*</etat>', 1), '') AS etat
FROM listed
