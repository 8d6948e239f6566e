-- The forest in service. Path lengths are decimals, so that they add up alike in any order.
SELECT *, dense_rank() OVER (ORDER BY tree_id) AS tree_no, feature_index IS NULL OR cut IS NULL AS is_leaf,
       depth + CASE WHEN n_rows <= 1 THEN 0 WHEN n_rows = 2 THEN 1
                    ELSE 2 * (ln(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows
               END::DECIMAL(18, 13) AS path_length
FROM saved_forest
