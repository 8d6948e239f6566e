-- The path length in every tree of the profiles whose feature cells are in $input.
-- uses: forest_nodes
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS id, nameOrig, period, list(cleaned ORDER BY feature_index) AS features
    FROM $input GROUP BY nameOrig, period
), walk AS (
    SELECT id, unnest((SELECT list(DISTINCT tree_id) FROM forest_nodes)) AS tree_id, 1::BIGINT AS node_no FROM vectors
    UNION ALL
    SELECT id, tree_id, CASE WHEN features[feature_index + 1] <= cut THEN 2 * node_no ELSE 2 * node_no + 1 END
    FROM walk JOIN forest_nodes USING (tree_id, node_no) JOIN vectors USING (id)
    WHERE NOT is_leaf
)
SELECT nameOrig, period, tree_no, path_length
FROM walk JOIN forest_nodes USING (tree_id, node_no) JOIN vectors USING (id)
WHERE is_leaf
