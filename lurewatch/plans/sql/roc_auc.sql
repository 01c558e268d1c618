WITH scored AS (
    SELECT *, if(bool_or(p1 IS NULL) OVER (PARTITION BY model_id), 'prediction', 'p1') AS scored_by,
           if(scored_by = 'p1', p1, prediction) AS score
    FROM (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_id ORDER BY score)
              + (count(*) OVER (PARTITION BY model_id, score) - 1) / 2 AS place
    FROM scored
)
SELECT model_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative, scored_by,
       coalesce((sum(place * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0), 0)
           AS roc_auc
FROM ranked
GROUP BY model_id, scored_by
