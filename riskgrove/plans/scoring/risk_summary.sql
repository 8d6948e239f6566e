-- uses: scored_customers
SELECT count(*) AS n_customers,
       count(*) FILTER (is_anomaly = 0) AS n_normal,
       count(*) FILTER (is_anomaly = 1) AS n_alerts,
       count(*) FILTER (risk_level = 'HIGH') AS n_high,
       count(*) FILTER (risk_level = 'MEDIUM') AS n_medium,
       count(*) FILTER (risk_level = 'LOW') AS n_low,
       avg(is_anomaly) AS alert_rate
FROM scored_customers
