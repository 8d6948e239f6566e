-- uses: ranked_alerts, review_verdict_upsert
SELECT *, n_confirmed / nullif(n_decided, 0) AS precision
FROM (
    SELECT alert_rank AS k, nameOrig, coalesce(v.verdict, 'UNREVIEWED') AS verdict,
           count(*) FILTER (v.verdict IN ('FRAUD', 'CLEARED')) OVER (ORDER BY alert_rank) AS n_decided,
           count(*) FILTER (v.verdict = 'FRAUD') OVER (ORDER BY alert_rank) AS n_confirmed
    FROM ranked_alerts LEFT JOIN review_verdict_upsert v USING (nameOrig)
)
