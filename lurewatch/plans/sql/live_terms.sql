-- What each term of the live additive models adds to each site's log-odds.
SELECT check_id, model_id, model_name, intercept, position, feature, (coalesce(value, 0) - center) / spread AS z,
       if(model_name = 'Logistic Regression', weight * (coalesce(value, 0) - center) / spread,
          (ln(var0) + (z - mean0) ** 2 / var0 - ln(var1) - (z - mean1) ** 2 / var1) / 2) AS contribution
FROM (SELECT model_id, model_name, intercept, unnest(terms, recursive := true) FROM {{live_models}})
JOIN {{check_cells}} USING (feature)
