-- uses: forest_score, customer_labels
WITH placed AS (
    SELECT is_real_fraud,
           count(*) FILTER (is_real_fraud = 0) OVER (ORDER BY score)
               - count(*) FILTER (is_real_fraud = 0) OVER (PARTITION BY score) / 2 AS others_beaten,
           avg(is_real_fraud) OVER (ORDER BY score DESC) AS fraud_share_so_far
    FROM forest_score JOIN customer_labels USING (nameOrig)
)
SELECT count(*) AS n_customers,
       count(*) FILTER (is_real_fraud = 1) AS n_fraud_customers,
       avg(others_beaten) FILTER (is_real_fraud = 1) / nullif(n_customers - n_fraud_customers, 0) AS roc_auc,
       avg(fraud_share_so_far) FILTER (is_real_fraud = 1) AS average_precision
FROM placed
