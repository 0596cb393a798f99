-- uses: week_frame, half_hours, rolling_anchors
WITH states AS (
    SELECT *, first_departure <= snapshot_ts AND snapshot_ts < last_departure AS rolling,
           last_sequence IS NOT NULL AS anchored,
           anchored AND scheduled_ts > snapshot_ts AND stop_sequence IS NOT NULL AS ahead
    FROM week_frame
    JOIN half_hours USING (service_day)
    LEFT JOIN rolling_anchors USING (service_day, snapshot_ts, trip_id)
    WHERE minute(snapshot_ts) = 0
)
SELECT service_day, snapshot_ts,
       count(DISTINCT trip_id) AS trip_count,
       count(DISTINCT trip_id) FILTER (rolling) AS rolling_trips,
       count(DISTINCT trip_id) FILTER (anchored) AS anchored_trips,
       count(*) AS stop_count,
       count(*) FILTER (scheduled_ts <= snapshot_ts) AS passed_scheduled,
       count(*) FILTER (scheduled_ts > snapshot_ts) AS pending_scheduled,
       count(*) FILTER (observed_ts <= snapshot_ts) AS passed_observed,
       count(*) FILTER (observed_ts > snapshot_ts) AS pending_observed,
       count(*) FILTER (rolling) AS rolling_stop_count,
       count(*) FILTER (rolling AND scheduled_ts <= snapshot_ts) AS rolling_passed_scheduled,
       count(*) FILTER (rolling AND scheduled_ts > snapshot_ts) AS rolling_pending_scheduled,
       count(*) FILTER (rolling AND observed_ts <= snapshot_ts) AS rolling_passed_observed,
       count(*) FILTER (rolling AND observed_ts > snapshot_ts) AS rolling_pending_observed,
       count(*) FILTER (ahead) AS predictable,
       count(*) FILTER (ahead AND observed_ts > snapshot_ts AND observed_ts <= closed_at) AS predictable_labelled
FROM states
GROUP BY service_day, snapshot_ts
