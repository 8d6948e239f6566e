-- uses: feed
WITH small AS (
    SELECT nameOrig, step, amount, step - lag(step) OVER (PARTITION BY nameOrig ORDER BY step) AS pause
    FROM feed WHERE nameOrig IS NOT NULL AND step IS NOT NULL AND amount > 0 AND amount < 10000
)
SELECT nameOrig, min(step) AS first_step, max(step) AS last_step,
       count(*) AS n_transactions, sum(amount) AS total_amount
FROM (SELECT *, count(*) FILTER (pause > 6) OVER (PARTITION BY nameOrig ORDER BY step) AS burst FROM small)
GROUP BY nameOrig, burst HAVING count(*) >= 5
