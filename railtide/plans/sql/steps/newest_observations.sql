-- uses: board_normalize
SELECT *
FROM board_normalize
QUALIFY row_number() OVER (PARTITION BY station_id, day_train_num
                           ORDER BY request_ts DESC, train_pos, expected_ts DESC) = 1
