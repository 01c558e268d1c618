SELECT model_id, run_id, model_name, accuracy,
       (row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC, model_id))::INTEGER AS model_rank,
       model_rank = 1 AND accuracy > 0 AS is_best,
       coalesce(list_avg(fold_scores), accuracy) AS cv_mean, coalesce(list_stddev_pop(fold_scores), 0) AS cv_std
FROM saved_models JOIN {{classification_metrics}} USING (model_id)
WHERE status = 'SUCCESS'
