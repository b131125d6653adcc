-- The leaf that each risk reaches in each saved tree, by at most four steps from the root.
WITH coded AS (
    SELECT id, model, list(feature ORDER BY feature) AS features,
           list(if(feature IN ('veh_brand', 'veh_gas', 'area', 'region'), coalesce(code, -1), number) ORDER BY feature) AS x
    FROM risk_values LEFT JOIN saved_levels USING (model, feature, category)
    GROUP BY id, model
), trees AS (
    -- Lists count from 1, and a leaf leads back to itself.
    SELECT model, tree_no,
           [list_position(features, node.feature) FOR node IN nodes] AS asked,
           [node.threshold FOR node IN nodes] AS thresholds,
           [node.left_child + 1 FOR node IN nodes] AS lefts,
           [coalesce(node.right_child + 1, own) FOR node, own IN nodes] AS rights,
           [node.leaf_value FOR node IN nodes] AS leaf_values
    FROM (SELECT *, (SELECT any_value(features) FROM coded) AS features FROM saved_trees)
)
SELECT id, model, tree_no,
       leaf_values[list_reduce([1, 2, 3, 4], lambda node, step: if(x[asked[node]] <= thresholds[node], lefts[node], rights[node]), 1)] AS leaf_value
FROM coded JOIN trees USING (model)
