-- uses: ranked_alerts, customer_labels
SELECT *, n_true_positives / k AS precision,
       n_true_positives / (SELECT nullif(sum(is_real_fraud), 0) FROM customer_labels) AS recall
FROM (
    SELECT alert_rank AS k, nameOrig, (sum(is_real_fraud) OVER (ORDER BY alert_rank))::BIGINT AS n_true_positives
    FROM ranked_alerts JOIN customer_labels USING (nameOrig)
)
