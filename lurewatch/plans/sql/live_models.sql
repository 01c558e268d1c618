-- The newest successful model of each name.
FROM saved_models WHERE status = 'SUCCESS' QUALIFY model_id = max(model_id) OVER (PARTITION BY model_name)
