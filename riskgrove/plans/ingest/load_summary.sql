SELECT count(*) AS n_rows,
       count(*) FILTER (isFraud = 1) AS n_fraud,
       avg(isFraud) AS fraud_rate,
       count(DISTINCT nameOrig) AS n_customers,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE wallet_txns)) AS column_names
FROM wallet_txns
