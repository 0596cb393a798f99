-- uses: board_normalize, newest_observations
SELECT floor(shown.data_freshness / 60)::BIGINT AS lead_minutes, count(*) AS observations,
       avg(date_diff('second', final.expected_ts, shown.expected_ts)) AS mean_error,
       avg(abs(date_diff('second', final.expected_ts, shown.expected_ts))) AS mae
FROM board_normalize shown JOIN newest_observations final USING (station_id, day_train_num)
WHERE final.data_freshness <= 120 AND shown.request_ts < final.request_ts
GROUP BY lead_minutes
