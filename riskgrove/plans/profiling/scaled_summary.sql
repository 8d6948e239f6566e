-- uses: cells_of_profiles_of_history, scaler_fit
SELECT count(DISTINCT nameOrig) AS n_customers,
       count(DISTINCT feature)::INTEGER AS n_features,
       (count(DISTINCT feature) FILTER (n_values = 1))::INTEGER AS n_constant_features,
       round(avg((cleaned - mean) / scale), 4) + 0 AS cell_mean,
       round(stddev_pop((cleaned - mean) / scale), 4) AS cell_std
FROM cells_of_profiles_of_history
JOIN scaler_fit USING (feature)
JOIN (SELECT feature, count(DISTINCT cleaned) AS n_values FROM cells_of_profiles_of_history GROUP BY feature)
    USING (feature)
