-- uses: scored_replay
SELECT service_day, line, model_id, count(*) AS n_rows, avg(abs(label - predicted_delay)) AS model_mae,
       avg(abs(label - last_observed_delay)) AS naive_mae
FROM scored_replay
WHERE predicted_delay IS NOT NULL AND sequence_diff BETWEEN 1 AND 40 AND label BETWEEN -3000 AND 10000
GROUP BY ALL
