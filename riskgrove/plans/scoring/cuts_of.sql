-- The threshold and level cuts of the scores in $input.
WITH overall AS (
    SELECT count(*) AS n_customers, quantile_cont(score, 0.99) AS threshold FROM $input
), alerts AS (
    SELECT score - (SELECT threshold FROM overall) AS risk_score
    FROM $input WHERE score > (SELECT threshold FROM overall)
)
SELECT n_customers, threshold,
       (SELECT count(*) FROM alerts) AS n_alerts,
       (SELECT quantile_cont(risk_score, 0.25) FROM alerts) AS low_cut,
       (SELECT quantile_cont(risk_score, 0.75) FROM alerts) AS high_cut
FROM overall
