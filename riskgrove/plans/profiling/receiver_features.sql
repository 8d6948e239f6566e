SELECT nameDest,
       count(*) AS total_transactions,
       count(DISTINCT nameOrig) AS unique_senders,
       count(*) FILTER (type = 'TRANSFER') AS transfer_count,
       sum(amount) FILTER (isfinite(amount)) AS total_amount,
       max(amount) FILTER (isfinite(amount)) AS max_amount,
       avg(newbalanceDest - oldbalanceDest)
           FILTER (isfinite(newbalanceDest) AND isfinite(oldbalanceDest)) AS avg_balance_gain
FROM wallet_txns WHERE nameDest IS NOT NULL GROUP BY nameDest
