-- uses: rolling_stops, rolling_anchors
SELECT service_day, trip_id, stop_id, last_observed_delay AS naive_pred, delay AS api_pred,
       delay - last_observed_delay AS api_pred_ev
FROM rolling_stops LEFT JOIN rolling_anchors USING (service_day, snapshot_ts, trip_id)
WHERE snapshot_ts = noon AND scheduled_ts > noon AND (observed_ts IS NULL OR observed_ts > noon)
