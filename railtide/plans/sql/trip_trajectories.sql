-- uses: epoch_schedule
SELECT service_day, trip_id, line, min("time") AS begin_time, max("time") AS end_time,
       list({'stop_id': stop_id, 'time': "time"} ORDER BY "time", stop_id) AS stops
FROM epoch_schedule
WHERE line IS NOT NULL
GROUP BY service_day, trip_id, line
