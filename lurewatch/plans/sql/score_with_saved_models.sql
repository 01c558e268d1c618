WITH RECURSIVE live AS (FROM {{live_models}}),
cells AS (FROM {{check_cells}}),
tree_nodes AS (
    SELECT model_id, tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM saved_trees SEMI JOIN live USING (model_id)
), visits AS (
    SELECT check_id, unnest((SELECT list(DISTINCT tree_id) FROM tree_nodes)) AS tree_id, 0 AS node FROM site_checks
    UNION ALL
    SELECT check_id, tree_id, if(coalesce(value, 0) <= threshold, left_node, right_node)
    FROM visits JOIN tree_nodes USING (tree_id, node) JOIN cells USING (check_id, feature)
), parts AS (
    SELECT check_id, model_id, leaf_value AS part
    FROM visits JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL
    UNION ALL
    SELECT check_id, model_id, contribution FROM {{live_terms}}
)
SELECT check_id, model_name, model_id,
       if(model_name IN ('Decision Tree', 'Random Forest'), avg(part), 1 / (1 + exp(-intercept - sum(part)))) AS p1,
       (p1 > 0.5)::INTEGER AS prediction
FROM parts JOIN live USING (model_id)
GROUP BY check_id, model_name, model_id, intercept
