-- uses: csv_records
WITH cells AS (
    SELECT line_id, name, list_position(names, name) AS place, fields[list_position(names, name)] AS cell,
           CASE name WHEN 'step' THEN 2147483648 ELSE 128 END AS bound
    FROM (SELECT *, unnest(names) AS name FROM csv_records)
), faults AS (
    SELECT line_id, 1 AS precedence, 0 AS place, 'MALFORMED' AS reason, NULL::VARCHAR AS column_name
    FROM csv_records WHERE NOT is_well_quoted OR len(fields) > len(names)
    UNION ALL
    SELECT line_id, 2, place, 'BAD_INTEGER', name FROM cells
    WHERE name IN ('step', 'isFraud', 'isFlaggedFraud')
      AND (regexp_full_match(cell, ' *[+-]?[0-9]+ *')
           AND try_cast(cell AS DOUBLE) BETWEEN -bound AND bound - 1) IS NOT TRUE
    UNION ALL
    SELECT line_id, 3, place, 'BAD_NUMBER', name FROM cells
    WHERE name IN ('amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest', 'newbalanceDest')
      AND NOT regexp_full_match(cell, ' *(-?inf|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')
)
SELECT line_id, file_id, reason, column_name, line_text
FROM faults JOIN txn_file_lines USING (line_id)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY precedence, place) = 1
