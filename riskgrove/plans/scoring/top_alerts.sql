-- uses: ranked_alerts
SELECT alert_rank::INTEGER AS alert_rank, nameOrig, '...' || right(nameOrig, 6) AS short_id, risk_score, risk_level
FROM ranked_alerts WHERE alert_rank <= 20
