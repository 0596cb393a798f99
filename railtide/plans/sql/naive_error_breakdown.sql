-- uses: training_selection
WITH described AS (
    SELECT label - last_observed_delay AS error, stop_id, sequence_diff::TEXT AS sequence_diff, mission, line
    FROM training_selection
)
SELECT dimension, dimension_value, count(*) AS n_rows, avg(abs(error)) AS naive_mae, avg(error * error) AS naive_mse
FROM (UNPIVOT described ON COLUMNS(* EXCLUDE (error)) INTO NAME dimension VALUE dimension_value)
GROUP BY ALL
