-- uses: transfers
SELECT nameOrig, count(DISTINCT nameDest) AS n_destinations, count(*) AS n_transfers,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
       min(step) AS first_step, max(step) AS last_step
FROM transfers GROUP BY nameOrig HAVING n_destinations >= 10
