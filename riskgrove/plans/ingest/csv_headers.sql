-- The column names of each file that came. A header with an unclosed quote names nothing.
SELECT file_id,
       CASE WHEN regexp_full_match(header, '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),)+')
            THEN list_transform(
                regexp_extract_all(header, '("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),', 1),
                lambda field: CASE WHEN regexp_full_match(field, '"([^"]|"")*"')
                                   THEN replace(field[2:-2], '""', '"') ELSE field END)
            ELSE [] END AS names
FROM (SELECT file_id, regexp_replace(header_line, '^' || chr(65279), '') || ',' AS header FROM txn_files)
WHERE header IS NOT NULL
