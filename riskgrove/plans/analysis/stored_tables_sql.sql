-- uses: scored_customers
SELECT t.nameDest, count(DISTINCT t.nameOrig) AS n_senders,
       count(DISTINCT t.nameOrig) FILTER (sender.is_anomaly = 1) AS n_alerted_senders,
       coalesce(sum(t.amount) FILTER (sender.is_anomaly = 1 AND isfinite(t.amount)), 0) AS alerted_amount,
       any_value(receiver.risk_level) AS receiver_level
FROM wallet_txns t
JOIN scored_customers sender ON sender.nameOrig = t.nameOrig
LEFT JOIN scored_customers receiver ON receiver.nameOrig = t.nameDest
WHERE t.nameDest IS NOT NULL
GROUP BY t.nameDest
HAVING n_alerted_senders > 0
