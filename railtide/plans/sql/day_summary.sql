-- uses: week_frame
SELECT service_day, count(DISTINCT trip_id) AS trip_count, count(*) AS stop_count,
       count(*) FILTER (scheduled_ts <= noon) AS passed_scheduled,
       count(*) FILTER (scheduled_ts > noon) AS pending_scheduled,
       count(*) FILTER (observed_ts <= noon) AS passed_observed,
       count(*) FILTER (observed_ts > noon) AS pending_observed
FROM week_frame
GROUP BY service_day
