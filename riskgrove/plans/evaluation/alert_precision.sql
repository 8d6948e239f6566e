-- uses: ranked_alerts, customer_labels
SELECT avg(is_real_fraud) AS precision, count(*) AS n_alerts, sum(is_real_fraud)::BIGINT AS n_true_positives
FROM ranked_alerts JOIN customer_labels USING (nameOrig) HAVING count(*) > 0
