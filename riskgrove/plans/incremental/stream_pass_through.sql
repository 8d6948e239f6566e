-- uses: feed
SELECT t.txn_id AS transfer_txn_id, c.txn_id AS cashout_txn_id, c.nameOrig AS account, t.nameOrig AS source_account,
       t.amount, c.step - t.step AS hours_held
FROM feed t JOIN feed c ON c.nameOrig = t.nameDest AND c.amount = t.amount AND c.step - t.step BETWEEN 0 AND 24
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND isfinite(t.amount) AND t.amount > 0
