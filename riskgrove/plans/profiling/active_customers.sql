SELECT nameOrig, count(*) AS sender_transactions FROM wallet_txns GROUP BY nameOrig HAVING count(nameOrig) >= 2
