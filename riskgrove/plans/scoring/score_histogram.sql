-- uses: scored_customers
WITH ranges AS (
    SELECT is_anomaly, count(*) AS size, min(risk_score) = max(risk_score) AS is_single,
           min(risk_score) - is_single::INTEGER / 2 AS low, max(risk_score) + is_single::INTEGER / 2 AS high
    FROM scored_customers GROUP BY is_anomaly
), bins AS (
    SELECT *, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high
    FROM (SELECT *, (high - low) / 50 AS width, unnest(range(50))::INTEGER AS bin FROM ranges)
)
SELECT bins.is_anomaly, bin, bin_low, bin_high,
       count(*) FILTER (
           CASE WHEN is_single THEN bin = 25
                ELSE risk_score >= bin_low AND (risk_score < bin_high OR bin = 49) END) AS n,
       n / (size * width) AS density
FROM bins JOIN scored_customers USING (is_anomaly)
GROUP BY bins.is_anomaly, bin, bin_low, bin_high, size, width
