-- uses: scored_customers
WITH boxes AS (
    SELECT is_anomaly, count(*) AS n_customers, quantile_cont(cashout_ratio, 0.25) AS q1,
           quantile_cont(cashout_ratio, 0.5) AS median, quantile_cont(cashout_ratio, 0.75) AS q3
    FROM scored_customers GROUP BY is_anomaly
), whiskers AS (
    SELECT is_anomaly, n_customers, q1, median, q3,
           least(q1, min(cashout_ratio) FILTER (cashout_ratio >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
           greatest(q3, max(cashout_ratio) FILTER (cashout_ratio <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM boxes JOIN scored_customers USING (is_anomaly) GROUP BY is_anomaly, n_customers, q1, median, q3
)
SELECT whiskers.*, count(*) FILTER (cashout_ratio NOT BETWEEN whisker_low AND whisker_high) AS n_outliers
FROM whiskers JOIN scored_customers USING (is_anomaly) GROUP BY ALL
