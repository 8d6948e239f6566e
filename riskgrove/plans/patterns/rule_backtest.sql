-- uses: ranked_alerts, smurfing_windows, layering_fan_out, cashout_structuring, balance_mismatch, customer_labels
WITH found AS (
    SELECT 'FOREST' AS detector, nameOrig FROM ranked_alerts
    UNION SELECT 'SMURFING', nameOrig FROM smurfing_windows
    UNION SELECT 'LAYERING', nameOrig FROM layering_fan_out
    UNION SELECT 'CASHOUT', nameOrig FROM cashout_structuring
    UNION SELECT 'BALANCE', nameOrig FROM balance_mismatch
    UNION SELECT 'SOURCE_FLAG', nameOrig FROM wallet_txns WHERE isFlaggedFraud = 1
), labelled AS (
    SELECT *, count(*) OVER (PARTITION BY nameOrig) AS n_finders FROM found JOIN customer_labels USING (nameOrig)
)
SELECT *, n_true_positives / nullif(n_flagged, 0) AS precision,
       n_true_positives / (SELECT nullif(sum(is_real_fraud), 0) FROM customer_labels) AS recall
FROM (
    SELECT detector, count(nameOrig) AS n_flagged, count(*) FILTER (is_real_fraud = 1) AS n_true_positives,
           count(*) FILTER (is_real_fraud = 1 AND n_finders = 1) AS n_found_alone
    FROM (SELECT unnest(['FOREST', 'SMURFING', 'LAYERING', 'CASHOUT', 'BALANCE', 'SOURCE_FLAG']) AS detector)
    LEFT JOIN labelled USING (detector) GROUP BY detector
)
