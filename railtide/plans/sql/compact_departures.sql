SELECT left(day_train_num, 8) AS day, count(*) AS departures
FROM departures
WHERE day BETWEEN '20170213' AND '20170219'
GROUP BY day
