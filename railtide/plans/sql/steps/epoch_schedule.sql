-- uses: week_schedule
-- In February, Paris is one hour ahead of UTC.
SELECT *, epoch(scheduled_ts)::BIGINT - 3600 AS "time" FROM week_schedule
