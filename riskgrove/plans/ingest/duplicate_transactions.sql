SELECT min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(*) AS n_copies, step, nameOrig, amount
FROM wallet_txns
GROUP BY step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest,
         isFraud, isFlaggedFraud
HAVING count(*) > 1
