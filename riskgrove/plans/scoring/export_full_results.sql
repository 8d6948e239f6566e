-- uses: scored_customers
SELECT row_number() OVER (ORDER BY round(total_amount, 2) DESC NULLS LAST, nameOrig) AS record_no, *
FROM scored_customers
