SELECT nameOrig, step AS peak_end_step, peak_count, peak_amount, n_small
FROM (
    SELECT nameOrig, step, count(*) OVER last_day AS peak_count, sum(amount) OVER last_day AS peak_amount,
           count(*) OVER (PARTITION BY nameOrig) AS n_small
    FROM wallet_txns WHERE nameOrig IS NOT NULL AND amount > 0 AND amount < 10000
    WINDOW last_day AS (PARTITION BY nameOrig ORDER BY step RANGE 23 PRECEDING)
)
WHERE peak_count >= 5
QUALIFY row_number() OVER (PARTITION BY nameOrig ORDER BY peak_count DESC, step) = 1
