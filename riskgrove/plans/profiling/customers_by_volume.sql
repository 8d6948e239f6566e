-- uses: customer_features
SELECT nameOrig, row_number() OVER (ORDER BY round(total_amount, 2) DESC NULLS LAST, nameOrig) AS volume_rank,
       total_transactions, total_amount
FROM customer_features
