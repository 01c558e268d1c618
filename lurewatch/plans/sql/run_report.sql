SELECT m.run_id, count(*)::INTEGER AS n_models, (count(*) FILTER (status = 'SUCCESS'))::INTEGER AS n_successful,
       n_models - n_successful AS n_failed, 100 * n_successful / n_models AS success_rate,
       sum(training_seconds) AS total_seconds, max(best.model_name) AS best_model, max(accuracy) AS best_accuracy
FROM saved_models m LEFT JOIN (FROM {{model_leaderboard}} WHERE is_best) best USING (model_id)
GROUP BY m.run_id
