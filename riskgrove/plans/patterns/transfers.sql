SELECT * FROM wallet_txns WHERE type = 'TRANSFER' AND nameOrig <> nameDest
