-- uses: scored_selection
WITH errors AS (
    SELECT line, label, 'model' AS forecast, label - predicted_delay AS error FROM scored_selection
    UNION ALL
    SELECT line, label, 'naive', label - last_observed_delay FROM scored_selection
)
SELECT line, segment, forecast, count(*) AS n_rows, avg(abs(error)) AS mae, avg(error * error) AS mse,
       1 - mse / nullif(var_pop(label), 0) AS r2,
       1 - var_pop(error) / nullif(var_pop(label), 0) AS explained_variance
FROM (SELECT *, unnest(['all', CASE WHEN label >= 600 THEN 'large' ELSE 'small' END]) AS segment FROM errors)
GROUP BY line, segment, forecast
