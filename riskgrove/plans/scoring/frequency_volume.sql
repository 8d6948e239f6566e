-- uses: scored_customers
SELECT nameOrig, is_anomaly, total_transactions,
       CASE WHEN total_amount > -1 THEN ln(1 + total_amount) END AS log_total_amount
FROM scored_customers
