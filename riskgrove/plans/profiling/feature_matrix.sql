-- uses: customer_features
SELECT nameOrig,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE nameOrig)::DOUBLE) THEN COLUMNS(* EXCLUDE nameOrig)::DOUBLE ELSE 0 END
FROM customer_features
