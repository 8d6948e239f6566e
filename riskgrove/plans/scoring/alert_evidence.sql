-- uses: scored_customers
SELECT nameOrig, (row_number() OVER (PARTITION BY nameOrig ORDER BY amount DESC, row_no))::INTEGER AS evidence_rank,
       risk_level, row_no, step, type, amount, nameDest
FROM wallet_txns JOIN scored_customers USING (nameOrig)
WHERE is_anomaly = 1 AND isfinite(amount)
QUALIFY evidence_rank <= 5
