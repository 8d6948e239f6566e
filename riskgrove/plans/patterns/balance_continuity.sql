WITH entries AS (
    SELECT row_no, step, 'SENDER' AS side, nameOrig AS account, oldbalanceOrg AS opening, newbalanceOrig AS closing
    FROM wallet_txns
    UNION ALL
    SELECT row_no, step, 'RECEIVER', nameDest, oldbalanceDest, newbalanceDest FROM wallet_txns
)
SELECT row_no, side, account, lag(row_no) OVER ledger AS previous_row_no,
       round(opening - lag(closing) OVER ledger, 2) AS gap
FROM entries
WHERE account IS NOT NULL AND isfinite(opening) AND isfinite(closing) AND NOT (opening = 0 AND closing = 0)
WINDOW ledger AS (PARTITION BY account ORDER BY step, row_no, side DESC)
QUALIFY gap <> 0
