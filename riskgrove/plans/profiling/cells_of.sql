-- One row per feature of each profile in $input, with its raw and its cleaned value.
SELECT *, CASE WHEN isfinite(value) THEN value ELSE 0 END AS cleaned
FROM (
    SELECT nameOrig, period,
           unnest(range(11)) AS feature_index,
           unnest(['total_transactions', 'avg_amount', 'max_amount', 'total_amount', 'std_amount', 'avg_balance_before',
                   'avg_balance_delta', 'cashout_count', 'transfer_count', 'cashout_ratio',
                   'unique_destinations']) AS feature,
           unnest([total_transactions, avg_amount, max_amount, total_amount, std_amount, avg_balance_before,
                   avg_balance_delta, cashout_count, transfer_count, cashout_ratio, unique_destinations]) AS value
    FROM $input
)
