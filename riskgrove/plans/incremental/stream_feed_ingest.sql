SELECT DISTINCT txn_id,
       CASE WHEN step IS NULL OR nameOrig IS NULL THEN 'REJECTED'
            WHEN epoch_us(received_at) > epoch_us(TIMESTAMP '2025-03-01' + to_hours(step + 24)) THEN 'LATE'
            ELSE 'ON_TIME' END AS status,
       * EXCLUDE (txn_id, received_at)
FROM txn_feed
