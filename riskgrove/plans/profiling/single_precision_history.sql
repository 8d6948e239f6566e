-- uses: history
SELECT * REPLACE (
           coalesce(try_cast(amount AS FLOAT)::DOUBLE, amount * 'inf'::DOUBLE) AS amount,
           coalesce(try_cast(oldbalanceOrg AS FLOAT)::DOUBLE, oldbalanceOrg * 'inf'::DOUBLE) AS oldbalanceOrg,
           coalesce(try_cast(newbalanceOrig AS FLOAT)::DOUBLE, newbalanceOrig * 'inf'::DOUBLE) AS newbalanceOrig),
       history.amount AS exact_amount
FROM history
