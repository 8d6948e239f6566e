-- Each transaction, once for every day from its own on which its sender was active.
WITH dated AS (SELECT *, floor((step - 1) / 24)::INTEGER + 1 AS day_no FROM wallet_txns)
SELECT dated.*, period
FROM dated JOIN (SELECT DISTINCT nameOrig, day_no AS period FROM dated) USING (nameOrig)
WHERE day_no <= period
