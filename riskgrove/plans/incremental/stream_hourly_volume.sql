-- uses: feed
SELECT step, coalesce(feed.type, 'UNKNOWN') AS type, count(*) AS n_transactions,
       count(*) FILTER (isFlaggedFraud = 1) AS n_flagged,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
       max(amount) FILTER (isfinite(amount)) AS max_amount
FROM feed WHERE step IS NOT NULL GROUP BY 1, 2
