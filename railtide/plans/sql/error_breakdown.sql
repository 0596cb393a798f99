-- uses: scored_selection
WITH described AS (
    SELECT line, abs(label - predicted_delay) AS model_error, abs(label - last_observed_delay) AS naive_error,
           sequence_diff::TEXT AS sequence_diff, label::TEXT AS label,
           last_observed_delay::TEXT AS last_observed_delay, rolling_trips_on_line::TEXT AS rolling_trips_on_line,
           mission || '/' || sequence_diff AS mission_horizon
    FROM scored_selection
)
SELECT line, dimension, dimension_value, count(*) AS n_rows,
       avg(model_error) AS model_mae, avg(naive_error) AS naive_mae
FROM (UNPIVOT described ON COLUMNS(* EXCLUDE (line, model_error, naive_error))
      INTO NAME dimension VALUE dimension_value)
GROUP BY ALL
