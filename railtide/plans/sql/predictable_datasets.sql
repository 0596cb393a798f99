-- uses: training_set_backfill
SELECT * EXCLUDE (snapshot_ts), last_observed_delay AS naive_pred,
       abs(label_ev) AS naive_abs_error, pow(label_ev, 2) AS naive_sq_error
FROM training_set_backfill
WHERE snapshot_ts = service_day + INTERVAL 12 HOUR
