-- The feature cells in $input, standardised as the history's are, with one row per customer again.
-- uses: scaler_fit
FROM (SELECT nameOrig, feature, (cleaned - mean) / scale AS z FROM $input JOIN scaler_fit USING (feature))
PIVOT (max(z) FOR feature IN (
    'total_transactions', 'avg_amount', 'max_amount', 'total_amount', 'std_amount', 'avg_balance_before',
    'avg_balance_delta', 'cashout_count', 'transfer_count', 'cashout_ratio', 'unique_destinations'))
