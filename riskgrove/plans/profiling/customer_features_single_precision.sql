-- uses: profiles_of_single_precision_history
SELECT * EXCLUDE (period)
FROM profiles_of_single_precision_history
JOIN (
    SELECT nameOrig,
           count(*) FILTER (isfinite(exact_amount) AND abs(amount - exact_amount) > 0.0051) AS n_changed_amounts
    FROM single_precision_history GROUP BY nameOrig
) USING (nameOrig)
