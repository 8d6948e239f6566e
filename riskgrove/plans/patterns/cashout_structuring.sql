SELECT nameOrig, count(*) AS total_transactions, count(*) FILTER (type = 'CASH_OUT') AS cashout_count,
       cashout_count / total_transactions AS cashout_ratio,
       coalesce(sum(amount) FILTER (type = 'CASH_OUT' AND isfinite(amount)), 0) AS cashout_amount,
       count(DISTINCT nameDest) FILTER (type = 'CASH_OUT') AS n_agents
FROM wallet_txns WHERE nameOrig IS NOT NULL
GROUP BY nameOrig HAVING total_transactions >= 3 AND 5 * cashout_count > 4 * total_transactions
