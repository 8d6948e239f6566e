-- uses: forest_score, customer_labels
WITH cuts AS (
    SELECT unnest([1, 2, 5, 10, 20]) AS rate_per_mille, unnest(thresholds) AS threshold
    FROM (SELECT quantile_cont(score, [0.999, 0.998, 0.995, 0.99, 0.98]) AS thresholds FROM forest_score)
)
SELECT *, n_true_positives / nullif(n_alerts, 0) AS precision,
       n_true_positives / (SELECT nullif(sum(is_real_fraud), 0) FROM customer_labels) AS recall
FROM (
    SELECT rate_per_mille, threshold, count(score) AS n_alerts, count(*) FILTER (is_real_fraud = 1) AS n_true_positives
    FROM cuts LEFT JOIN (FROM forest_score JOIN customer_labels USING (nameOrig)) ON score > threshold
    GROUP BY rate_per_mille, threshold
)
