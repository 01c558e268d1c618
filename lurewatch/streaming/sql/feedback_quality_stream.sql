SELECT log_day + later::INTEGER AS end_day,
       count(*) FILTER (prediction = '1' AND user_label = '1') AS tp,
       count(*) FILTER (prediction = '1' AND user_label = '0') AS fp,
       count(*) FILTER (prediction = '0' AND user_label = '0') AS tn,
       count(*) FILTER (prediction = '0' AND user_label = '1') AS fn,
       (tp + tn) / count(*) AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall
FROM (SELECT *, unnest(range(7)) AS later FROM {{dated_feedback}})
WHERE prediction IN ('0', '1') AND user_label IN ('0', '1')
GROUP BY end_day
