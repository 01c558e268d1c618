WITH scores AS (
    SELECT model_id, group_name, coalesce(sum(importance), 0) AS score
    FROM (SELECT model_id, unnest((SELECT list(feature_groups) FROM feature_groups), recursive := true)
          FROM saved_models WHERE status = 'SUCCESS')
    LEFT JOIN {{model_importances}} USING (model_id, feature)
    GROUP BY ALL
)
SELECT *, if(sum(score) OVER model > 0, score / sum(score) OVER model, score) AS share
FROM scores
WINDOW model AS (PARTITION BY model_id)
