SELECT snapshot_ts::DATE AS service_day, snapshot_ts
FROM generate_series(TIMESTAMP '2017-02-13', TIMESTAMP '2017-02-19 23:30:00', INTERVAL 30 MINUTE) t(snapshot_ts)
