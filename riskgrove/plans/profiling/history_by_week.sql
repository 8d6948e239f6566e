SELECT *, floor((step - 1) / 168)::INTEGER + 1 AS period FROM wallet_txns
