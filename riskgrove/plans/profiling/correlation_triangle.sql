-- uses: feature_names, feature_correlation
SELECT feature_a, feature_b, correlation,
       CASE WHEN correlation IS NOT NULL
            THEN rank() OVER (ORDER BY round(abs(correlation), 2) DESC NULLS LAST) END::INTEGER AS redundancy_rank
FROM feature_correlation JOIN feature_names a ON a.feature = feature_a JOIN feature_names b ON b.feature = feature_b
WHERE a.feature_index > b.feature_index
