-- The fields of each non-blank line under a good header, with missing values as nulls.
-- uses: csv_headers, dataset_validate
SELECT line_id, file_id, line_text, names,
       regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') AS is_well_quoted,
       list_transform(
           list_transform(
               regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),', 1),
               lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END),
           lambda field: CASE WHEN NOT list_contains(
               ['', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '#N/A N/A', '<NA>', 'NaN', 'nan', '-NaN', '-nan',
                'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], field) THEN field END) AS fields
FROM txn_file_lines JOIN csv_headers USING (file_id) JOIN dataset_validate USING (file_id)
WHERE status = 'OK' AND trim(line_text, ' ') <> ''
