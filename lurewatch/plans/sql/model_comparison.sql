UNPIVOT (SELECT run_id, model_id, model_name, accuracy, "precision", recall, f1, roc_auc
         FROM saved_models JOIN {{classification_metrics}} USING (model_id) JOIN {{roc_auc}} USING (model_id)
         WHERE status = 'SUCCESS')
ON accuracy, "precision", recall, f1, roc_auc INTO NAME metric VALUE value
