SELECT model_id,
       count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (prediction = 0 AND label = 0) AS tn, count(*) FILTER (prediction = 0 AND label = 1) AS fn,
       (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL)
GROUP BY model_id
