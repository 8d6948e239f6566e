-- uses: ranked_alerts, smurfing_windows, layering_fan_out, cashout_structuring, balance_mismatch
SELECT *, is_smurfing::INTEGER + is_layering::INTEGER + is_cashout_structuring::INTEGER
          + is_balance_manipulation::INTEGER AS n_patterns
FROM (
    SELECT nameOrig, risk_score, risk_level,
           nameOrig IN (SELECT nameOrig FROM smurfing_windows) AS is_smurfing,
           nameOrig IN (SELECT nameOrig FROM layering_fan_out) AS is_layering,
           nameOrig IN (SELECT nameOrig FROM cashout_structuring) AS is_cashout_structuring,
           nameOrig IN (SELECT nameOrig FROM balance_mismatch WHERE nameOrig IS NOT NULL) AS is_balance_manipulation
    FROM ranked_alerts
)
