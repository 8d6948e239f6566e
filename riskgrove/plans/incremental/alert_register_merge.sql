-- uses: scored_customers, grades_of_scores_of_paths_of_cells_of_profiles_of_history_and_feed
SELECT nameOrig,
       CASE WHEN later.is_anomaly = 0 THEN 'DROPPED'
            WHEN coalesce(earlier.is_anomaly, 0) = 0 THEN 'NEW'
            WHEN earlier.risk_level <> later.risk_level THEN 'REGRADED'
            ELSE 'UNCHANGED' END AS status,
       earlier.risk_level AS previous_level, later.risk_level AS current_level, later.risk_score AS current_risk_score
FROM grades_of_scores_of_paths_of_cells_of_profiles_of_history_and_feed later
LEFT JOIN scored_customers earlier USING (nameOrig)
WHERE later.is_anomaly = 1 OR earlier.is_anomaly = 1
