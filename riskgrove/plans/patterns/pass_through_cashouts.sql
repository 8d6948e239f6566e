-- uses: transfers
SELECT c.row_no AS cashout_row_no, t.row_no AS transfer_row_no, c.nameOrig AS account, t.nameOrig AS source_account,
       c.step - t.step AS hours_held,
       CASE WHEN isfinite(c.amount) AND isfinite(t.amount) AND c.amount > 0 AND t.amount > 0
            THEN c.amount / t.amount END AS cashed_share
FROM wallet_txns c JOIN transfers t ON t.nameDest = c.nameOrig AND c.step - t.step BETWEEN 0 AND 24
WHERE c.type = 'CASH_OUT'
QUALIFY row_number() OVER (PARTITION BY c.row_no ORDER BY t.step DESC, t.row_no DESC) = 1
