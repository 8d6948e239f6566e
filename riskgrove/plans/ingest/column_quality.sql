WITH names AS (
    SELECT column_name FROM (DESCRIBE wallet_txns) WHERE column_name <> 'row_no'
), numbers AS (
    SELECT column_name, number, NULL::VARCHAR AS word
    FROM (SELECT COLUMNS(* EXCLUDE (row_no, type, nameOrig, nameDest))::DOUBLE FROM wallet_txns)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
), words AS (
    SELECT column_name, NULL::DOUBLE AS number, word
    FROM (SELECT type, nameOrig, nameDest FROM wallet_txns)
    UNPIVOT INCLUDE NULLS (word FOR column_name IN (COLUMNS(*)))
)
SELECT names.column_name,
       count(cells.column_name) FILTER (number IS NULL AND word IS NULL) AS n_null,
       count(*) FILTER (isnan(number)) AS n_nan,
       count(*) FILTER (isinf(number)) AS n_infinite,
       count(*) FILTER (isfinite(number) AND number < 0) AS n_negative,
       count(DISTINCT word) + count(DISTINCT number) FILTER (isfinite(number)) AS n_distinct
FROM names LEFT JOIN (FROM numbers UNION ALL FROM words) AS cells ON cells.column_name = names.column_name
GROUP BY names.column_name
