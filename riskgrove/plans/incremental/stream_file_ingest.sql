-- uses: dataset_validate, csv_quarantine, csv_load
SELECT file_id,
       CASE WHEN v.status <> 'OK' THEN v.status WHEN bad.n > 0 THEN 'BAD_VALUES' ELSE 'LOADED' END AS status,
       coalesce(bad.n, 0) AS n_bad_lines, coalesce(loaded.n, 0) AS n_rows, coalesce(loaded.fraud, 0) AS n_fraud
FROM dataset_validate v
LEFT JOIN (SELECT file_id, count(*) AS n FROM csv_quarantine GROUP BY file_id) bad USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n, count(*) FILTER (isFraud = 1) AS fraud FROM csv_load GROUP BY file_id) loaded
    USING (file_id)
