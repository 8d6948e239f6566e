-- uses: scored_customers
SELECT if(grouping(d) = 0, 'D', '-') || if(grouping(t) = 0, 'T', '-') || if(grouping(l) = 0, 'L', '-') AS grouped_by,
       coalesce(d, 0) AS day_no, coalesce(t, 'ALL') AS type, coalesce(l, 'ALL') AS risk_level,
       count(*) AS n_transactions, count(DISTINCT nameOrig) AS n_customers, count(*) FILTER (isFraud = 1) AS n_fraud,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM (
    SELECT floor((step - 1) / 24)::INTEGER + 1 AS d, coalesce(type, 'UNKNOWN') AS t,
           coalesce(risk_level, 'UNKNOWN') AS l,
           nameOrig, isFraud, amount
    FROM wallet_txns LEFT JOIN scored_customers USING (nameOrig)
)
GROUP BY CUBE (d, t, l) HAVING count(*) > 0
