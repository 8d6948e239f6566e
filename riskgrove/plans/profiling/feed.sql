SELECT DISTINCT * EXCLUDE (received_at), 0 AS period FROM txn_feed
