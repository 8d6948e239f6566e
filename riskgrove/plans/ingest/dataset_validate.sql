-- uses: csv_headers
SELECT file_id,
       CASE WHEN names IS NULL THEN 'NOT_FOUND' WHEN len(missing) = 0 THEN 'OK' ELSE 'MISSING_COLUMNS' END AS status,
       CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(missing, ','), '') END AS missing_columns,
       list_contains(names, 'isFlaggedFraud') AS has_flag_column
FROM (
    SELECT file_id, names,
           list_filter(
               ['step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'newbalanceOrig',
                'nameDest', 'oldbalanceDest', 'newbalanceDest', 'isFraud'],
               lambda name: NOT list_contains(names, name)) AS missing
    FROM txn_files LEFT JOIN csv_headers USING (file_id)
)
