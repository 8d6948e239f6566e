-- uses: forest_score, scored_customers
WITH smaller AS (
    SELECT n_trees, nameOrig,
           pow(2, -avg(path_length)::DOUBLE / (2 * (ln(255) + 0.5772156649) - 2 * 255 / 256)) AS own_score
    FROM (SELECT *, unnest([25, 50, 100]) AS n_trees FROM paths_of_cells_of_profiles_of_history)
    WHERE tree_no <= n_trees GROUP BY n_trees, nameOrig
), compared AS (
    SELECT n_trees, own_score > threshold AS is_flagged, is_anomaly, abs(own_score - score) AS gap
    FROM smaller
    JOIN (SELECT n_trees, quantile_cont(own_score, 0.99) AS threshold FROM smaller GROUP BY n_trees) USING (n_trees)
    JOIN forest_score USING (nameOrig) JOIN scored_customers USING (nameOrig)
)
SELECT n_trees, count(*) FILTER (is_flagged) AS n_alerts,
       count(*) FILTER (is_flagged AND is_anomaly = 1) AS n_shared_alerts,
       avg(gap) AS mean_score_gap, max(gap) AS max_score_gap
FROM (SELECT unnest([25, 50, 100]) AS n_trees) LEFT JOIN compared USING (n_trees)
GROUP BY n_trees
