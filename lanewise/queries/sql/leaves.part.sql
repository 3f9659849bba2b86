-- The leaf that each row of `inputs`, which has a row_id and the features, reaches in each tree of
-- `models`.
WITH RECURSIVE nodes AS (SELECT model_id, unnest(nodes, max_depth := 2) FROM models),
listed AS (SELECT model_id, unnest(features, max_depth := 2) FROM models),
given AS (
    SELECT * FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM inputs)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (row_id))))
),
offered AS MATERIALIZED (
    SELECT
        model_id,
        row_id,
        listed.name AS feature,
        CASE
            WHEN given.name NOT NULL THEN text
            WHEN categorical THEN 'Unknown'
            ELSE coalesce(train_median, 0)::VARCHAR
        END AS text
    FROM (SELECT row_id FROM inputs) CROSS JOIN listed LEFT JOIN given USING (row_id, name)
),
walk AS (
    SELECT model_id, row_id, tree, node FROM inputs, nodes WHERE node = 0
    UNION ALL
    SELECT
        model_id, row_id, tree,
        if(if(cut NOT NULL, text::DOUBLE < cut, list_contains(levels, text)), yes_node, no_node)
    FROM walk JOIN nodes USING (model_id, tree, node) JOIN offered USING (model_id, row_id, feature)
)
SELECT model_id, row_id, tree, leaf, base_margin, coalesce(threshold, 0.5) AS threshold
FROM walk
JOIN nodes USING (model_id, tree, node)
JOIN (SELECT model_id, base_margin, threshold FROM models) USING (model_id)
WHERE feature IS NULL
