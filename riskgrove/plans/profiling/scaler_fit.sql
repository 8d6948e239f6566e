-- uses: cells_of_profiles_of_history
SELECT feature, count(*) AS n_customers, avg(cleaned) AS mean,
       CASE WHEN min(cleaned) < max(cleaned) THEN stddev_pop(cleaned) ELSE 1 END AS scale
FROM cells_of_profiles_of_history GROUP BY feature
