-- uses: feature_names, cells_of_profiles_of_history
WITH finite AS (
    SELECT * FROM cells_of_profiles_of_history WHERE isfinite(value)
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM finite a JOIN finite b USING (nameOrig) GROUP BY a.feature, b.feature
)
SELECT feature_a, feature_b, coalesce(n, 0) AS n_customers, correlation
FROM (SELECT feature AS feature_a, unnest((SELECT list(feature) FROM feature_names)) AS feature_b FROM feature_names)
LEFT JOIN measured USING (feature_a, feature_b)
