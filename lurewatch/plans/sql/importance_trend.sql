SELECT model_name, feature, (row_number() OVER history)::INTEGER AS step, run_id, importance,
       importance - lag(importance) OVER history AS delta
FROM (FROM saved_models WHERE status = 'SUCCESS'
      QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_id DESC) <= 5)
JOIN {{model_importances}} USING (model_id)
WINDOW history AS (PARTITION BY model_name, feature ORDER BY model_id)
