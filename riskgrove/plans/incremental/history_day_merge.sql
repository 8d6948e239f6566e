SELECT source, source_id, (floor((step::BIGINT - 1) / 24) + 1)::INTEGER AS day_no, step, type, amount, nameOrig,
       oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
FROM (
    SELECT 'HISTORY' AS source, row_no AS source_id, * FROM wallet_txns
    UNION ALL BY NAME
    SELECT DISTINCT 'FEED' AS source, txn_id AS source_id, * FROM txn_feed
    WHERE step IS NOT NULL AND nameOrig IS NOT NULL
)
