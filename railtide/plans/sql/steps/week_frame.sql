-- uses: week_schedule
WITH estimates AS (
    SELECT station_id, day_train_num, nullif(miss, 'Unknown') AS mission,
       (CASE WHEN regexp_full_match(data_freshness, '-?[0-9]{1,9}') THEN data_freshness::INT END)::BIGINT AS freshness,
       CASE WHEN regexp_full_match(expected_passage_day, '[0-9]{8}')
            THEN try_strptime(expected_passage_day, '%Y%m%d') END AS passage_day,
       CASE WHEN regexp_full_match(expected_passage_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN split_part(expected_passage_time, ':', 1)::INT * 3600
                 + split_part(expected_passage_time, ':', 2)::INT * 60
                 + split_part(expected_passage_time, ':', 3)::INT END AS passage_seconds
    FROM departures
)
SELECT s.*, e.station_id IS NOT NULL AS is_matched, mission, freshness AS data_freshness,
       CASE WHEN freshness IS NOT NULL THEN passage_day + to_seconds(passage_seconds) END AS observed_ts,
       date_diff('second', scheduled_ts, observed_ts) AS delay,
       isodow(service_day) <= 5 AS business_day,
       service_day + INTERVAL 12 HOUR AS noon,
       service_day + INTERVAL 28 HOUR AS closed_at
FROM week_schedule s
LEFT JOIN estimates e USING (station_id, day_train_num)
