-- uses: week_schedule
WITH names AS (
    SELECT count(DISTINCT stop_id) AS ids
    FROM week_schedule JOIN stops USING (stop_id)
    WHERE stop_name IS NOT NULL
    GROUP BY stop_name
)
SELECT count(*) AS name_count, avg(ids) AS mean_ids, stddev_samp(ids) AS stddev_ids, min(ids) AS min_ids,
       quantile_cont(ids::DOUBLE, 0.25) AS q25_ids, quantile_cont(ids::DOUBLE, 0.5) AS median_ids,
       quantile_cont(ids::DOUBLE, 0.75) AS q75_ids, max(ids) AS max_ids
FROM names
