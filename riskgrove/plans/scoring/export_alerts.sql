-- uses: ranked_alerts
SELECT * RENAME (alert_rank AS record_no) FROM ranked_alerts
