WITH located AS (
    SELECT event_id, timezone('Europe/Paris', timezone('UTC', ts)) AS local_ts FROM events
)
SELECT event_id, local_ts, (local_ts - INTERVAL 3 HOUR)::DATE AS service_day,
       lpad((hour(local_ts) + CASE WHEN hour(local_ts) < 3 THEN 24 ELSE 0 END)::TEXT, 2, '0')
           || strftime(local_ts, ':%M:%S') AS service_time,
       isodow(service_day) <= 5 AS business_day
FROM located
