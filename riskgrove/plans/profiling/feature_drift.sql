-- uses: cells_of_profiles_of_history_by_week
WITH samples AS (
    SELECT period AS week_no, feature, round(cleaned, 6) AS x, true AS is_current
    FROM cells_of_profiles_of_history_by_week
    UNION ALL
    SELECT period + 1, feature, round(cleaned, 6), false FROM cells_of_profiles_of_history_by_week
), counted AS (
    SELECT week_no, feature,
           count(*) FILTER (is_current) OVER whole AS n_customers,
           count(*) FILTER (NOT is_current) OVER whole AS n_previous_customers,
           count(*) FILTER (is_current) OVER up_to AS current_up_to,
           count(*) FILTER (NOT is_current) OVER up_to AS previous_up_to
    FROM samples
    WINDOW whole AS (PARTITION BY week_no, feature), up_to AS (PARTITION BY week_no, feature ORDER BY x)
)
SELECT week_no, feature, n_customers, n_previous_customers,
       max(abs(current_up_to / n_customers - previous_up_to / n_previous_customers)) AS ks_distance
FROM counted WHERE n_customers > 0 AND n_previous_customers > 0 GROUP BY ALL
