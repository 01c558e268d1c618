WITH gains AS (
    SELECT model_id, model_name, tree_id, node.feature AS feature,
           (node.cover * node.impurity - list_sum(list_transform([node.left_node, node.right_node],
               lambda child: nodes[child + 1].cover * nodes[child + 1].impurity))) / nodes[1].cover AS gain
    FROM (SELECT *, unnest(nodes) AS node FROM saved_trees) JOIN saved_models USING (model_id)
    WHERE node.feature IS NOT NULL
), weighted AS (
    SELECT model_id, feature, sum(gain) OVER (PARTITION BY tree_id) AS of_tree,
           CASE WHEN model_name <> 'Random Forest' THEN gain WHEN of_tree > 0 THEN gain / of_tree ELSE 0 END AS part
    FROM gains
), known AS (
    SELECT model_id, feature, sum(part) / sum(sum(part)) OVER (PARTITION BY model_id) AS value
    FROM weighted GROUP BY model_id, feature QUALIFY sum(sum(part)) OVER (PARTITION BY model_id) > 0
    UNION ALL
    SELECT model_id, term.feature, abs(term.weight) FROM (SELECT *, unnest(terms) AS term FROM saved_models)
)
SELECT model_id, feature, coalesce(value, 0) AS importance
FROM (SELECT model_id, unnest((SELECT list(column_name) FROM (DESCRIBE site_checks))) AS feature
      FROM saved_models WHERE status = 'SUCCESS' AND model_name <> 'Naive Bayes')
LEFT JOIN known USING (model_id, feature)
WHERE feature NOT IN ('check_id', 'result')
