SELECT * FROM wallet_txns
