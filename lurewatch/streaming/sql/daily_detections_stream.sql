SELECT log_day, count(*) AS n_feedback, count(*) FILTER (prediction = '1') AS detections
FROM {{dated_feedback}}
GROUP BY log_day
