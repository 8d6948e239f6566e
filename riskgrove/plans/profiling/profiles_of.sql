-- The eleven features of each sender in $input, separately for each of its periods.
SELECT nameOrig, period,
       count(*) AS total_transactions,
       nullif(avg(amount), 'NaN') AS avg_amount,
       max(amount) AS max_amount,
       nullif(sum(amount), 'NaN') AS total_amount,
       CASE WHEN bool_and(isfinite(amount)) AND min(amount) < max(amount)
            THEN stddev_pop(amount) FILTER (isfinite(amount)) ELSE 0 END AS std_amount,
       nullif(avg(nullif(oldbalanceOrg, 'NaN')), 'NaN') AS avg_balance_before,
       nullif(avg(nullif(oldbalanceOrg - newbalanceOrig, 'NaN')), 'NaN') AS avg_balance_delta,
       count(*) FILTER (type = 'CASH_OUT') AS cashout_count,
       count(*) FILTER (type = 'TRANSFER') AS transfer_count,
       count(*) FILTER (type = 'CASH_OUT') / count(*) AS cashout_ratio,
       count(DISTINCT nameDest) AS unique_destinations
FROM (SELECT * REPLACE (nullif(amount, 'NaN') AS amount) FROM $input)
WHERE nameOrig IS NOT NULL
GROUP BY nameOrig, period
