-- Flag, risk score and level of the scores in $input, under their own cuts.
-- uses: cuts_of_$input
SELECT nameOrig, (risk_score > 0)::INTEGER AS is_anomaly, risk_score,
       CASE WHEN risk_score <= 0 THEN 'NORMAL'
            WHEN risk_score >= (SELECT high_cut FROM cuts_of_$input) THEN 'HIGH'
            WHEN risk_score >= (SELECT low_cut FROM cuts_of_$input) THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level
FROM (SELECT nameOrig, score - (SELECT threshold FROM cuts_of_$input) AS risk_score FROM $input)
