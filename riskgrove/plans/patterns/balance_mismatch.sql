SELECT row_no, nameOrig, type, amount,
       round(newbalanceOrig - (oldbalanceOrg + if(type = 'CASH_IN', amount, -amount)), 2) AS gap
FROM wallet_txns
WHERE type IN ('PAYMENT', 'CASH_OUT', 'CASH_IN', 'TRANSFER', 'DEBIT')
  AND isfinite(amount) AND isfinite(oldbalanceOrg) AND isfinite(newbalanceOrig)
  AND NOT (oldbalanceOrg = 0 AND newbalanceOrig = 0) AND gap <> 0
