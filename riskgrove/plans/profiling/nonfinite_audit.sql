-- uses: feature_names, cells_of_profiles_of_history
SELECT coalesce(feature, 'ALL') AS feature,
       count(nameOrig) AS n_cells,
       count(nameOrig) FILTER (value IS NULL) AS n_nan,
       count(*) FILTER (isinf(value)) AS n_inf
FROM feature_names LEFT JOIN cells_of_profiles_of_history USING (feature)
GROUP BY ROLLUP (feature)
