-- uses: scored_customers, customer_labels
SELECT nameOrig, is_anomaly, is_real_fraud,
       ['TRUE_NEGATIVE', 'FALSE_NEGATIVE', 'FALSE_POSITIVE', 'TRUE_POSITIVE'][1 + 2 * is_anomaly + is_real_fraud]
           AS outcome
FROM scored_customers JOIN customer_labels USING (nameOrig)
