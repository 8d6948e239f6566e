SELECT *, 0 AS period FROM wallet_txns
