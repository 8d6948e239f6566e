-- uses: scores_of_paths_of_cells_of_profiles_of_history_and_feed, score_cuts
SELECT nameOrig, total_transactions, risk_score, coalesce(risk_score > 0, false)::INTEGER AS is_anomaly,
       CASE WHEN is_anomaly = 0 THEN 'NORMAL'
            WHEN risk_score >= (SELECT high_cut FROM score_cuts) THEN 'HIGH'
            WHEN risk_score >= (SELECT low_cut FROM score_cuts) THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level
FROM (
    SELECT nameOrig, score - (SELECT threshold FROM score_cuts) AS risk_score
    FROM scores_of_paths_of_cells_of_profiles_of_history_and_feed
)
JOIN profiles_of_history_and_feed USING (nameOrig)
WHERE nameOrig IN (SELECT nameOrig FROM feed)
