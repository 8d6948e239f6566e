SELECT nameOrig, max(isFraud)::INTEGER AS is_real_fraud FROM wallet_txns WHERE nameOrig IS NOT NULL GROUP BY nameOrig
