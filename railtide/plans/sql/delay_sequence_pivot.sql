-- uses: week_frame, long_runs
SELECT service_day, trip_id,
       arg_max(delay, stop_id) FILTER (stop_sequence = 0) AS delay_0,
       arg_max(delay, stop_id) FILTER (stop_sequence = 1) AS delay_1,
       arg_max(delay, stop_id) FILTER (stop_sequence = 2) AS delay_2,
       arg_max(delay, stop_id) FILTER (stop_sequence = 3) AS delay_3,
       arg_max(delay, stop_id) FILTER (stop_sequence = 4) AS delay_4,
       arg_max(delay, stop_id) FILTER (stop_sequence = 5) AS delay_5,
       arg_max(delay, stop_id) FILTER (stop_sequence = 6) AS delay_6,
       arg_max(delay, stop_id) FILTER (stop_sequence = 7) AS delay_7,
       arg_max(delay, stop_id) FILTER (stop_sequence = 8) AS delay_8,
       arg_max(delay, stop_id) FILTER (stop_sequence = 9) AS delay_9,
       arg_max(delay, stop_id) FILTER (stop_sequence = 10) AS delay_10,
       arg_max(delay, stop_id) FILTER (stop_sequence = 11) AS delay_11,
       arg_max(delay, stop_id) FILTER (stop_sequence = 12) AS delay_12,
       arg_max(delay, stop_id) FILTER (stop_sequence = 13) AS delay_13,
       arg_max(delay, stop_id) FILTER (stop_sequence = 14) AS delay_14,
       arg_max(delay, stop_id) FILTER (stop_sequence = 15) AS delay_15,
       arg_max(delay, stop_id) FILTER (stop_sequence = 16) AS delay_16,
       arg_max(delay, stop_id) FILTER (stop_sequence = 17) AS delay_17,
       arg_max(delay, stop_id) FILTER (stop_sequence = 18) AS delay_18
FROM week_frame JOIN long_runs USING (service_day, trip_id)
WHERE delay IS NOT NULL
GROUP BY service_day, trip_id
