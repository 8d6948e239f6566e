-- uses: transfers
SELECT nameOrig AS payer, nameDest AS payee, sum(amount) AS amount
FROM transfers WHERE isfinite(amount) AND amount > 0 GROUP BY nameOrig, nameDest
