SELECT check_id, (row_number() OVER by_size)::INTEGER AS step, feature, contribution,
       intercept + sum(contribution) OVER by_size AS running_logit,
       intercept + sum(contribution) OVER (PARTITION BY check_id) AS total_logit,
       1 / (1 + exp(-total_logit)) AS p1
FROM {{live_terms}}
WHERE model_name = 'Logistic Regression'
WINDOW by_size AS (PARTITION BY check_id ORDER BY abs(contribution) DESC, position)
QUALIFY step <= 10
