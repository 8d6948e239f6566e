SELECT *, count(nameOrig) OVER (PARTITION BY nameOrig) AS sender_transactions
FROM wallet_txns
QUALIFY sender_transactions >= 2
