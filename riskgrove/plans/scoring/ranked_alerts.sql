-- uses: scored_customers
SELECT row_number() OVER (ORDER BY risk_score DESC, nameOrig) AS alert_rank, *
FROM scored_customers WHERE is_anomaly = 1
