-- uses: csv_records, csv_quarantine
SELECT file_id,
       try_cast(fields[list_position(names, 'step')] AS INTEGER) AS step,
       fields[list_position(names, 'type')] AS type,
       try_cast(fields[list_position(names, 'amount')] AS DOUBLE) AS amount,
       fields[list_position(names, 'nameOrig')] AS nameOrig,
       try_cast(fields[list_position(names, 'oldbalanceOrg')] AS DOUBLE) AS oldbalanceOrg,
       try_cast(fields[list_position(names, 'newbalanceOrig')] AS DOUBLE) AS newbalanceOrig,
       fields[list_position(names, 'nameDest')] AS nameDest,
       try_cast(fields[list_position(names, 'oldbalanceDest')] AS DOUBLE) AS oldbalanceDest,
       try_cast(fields[list_position(names, 'newbalanceDest')] AS DOUBLE) AS newbalanceDest,
       try_cast(fields[list_position(names, 'isFraud')] AS TINYINT) AS isFraud,
       try_cast(fields[list_position(names, 'isFlaggedFraud')] AS TINYINT) AS isFlaggedFraud
FROM csv_records
WHERE file_id NOT IN (SELECT file_id FROM csv_quarantine)
