SELECT nameOrig, review_id, upper(trim(verdict, ' ')) AS verdict, note,
       count(*) OVER (PARTITION BY nameOrig) AS n_reviews
FROM (SELECT DISTINCT * FROM case_reviews) r
WHERE nameOrig IS NOT NULL AND upper(trim(r.verdict, ' ')) IN ('FRAUD', 'CLEARED', 'OPEN')
QUALIFY row_number() OVER (PARTITION BY nameOrig ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
