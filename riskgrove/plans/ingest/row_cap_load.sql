SELECT row_cap, count(row_no) AS n_rows, max(row_no) AS last_row_no, max(step) AS max_step,
       count(DISTINCT nameOrig) AS n_customers, count(*) FILTER (isFraud = 1) AS n_fraud
FROM (SELECT DISTINCT n_rows_to_load AS row_cap FROM run_configs WHERE n_rows_to_load > 0)
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY row_no) AS place FROM wallet_txns) ON place <= row_cap
GROUP BY row_cap
