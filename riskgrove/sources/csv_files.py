"""Validation and loading of CSV deliveries.

Loading is all-or-nothing per file. Columns are resolved by name from each file's header, so one
delivery may mix column orders. Lines are validated independently, so a large file can be split
across many tasks.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.errors import LoadError, MissingColumnsError
from riskgrove.functions import csv_fields, sql
from riskgrove.operators.joins import lookup_join
from riskgrove.schema import OPTIONAL_COLUMN, REQUIRED_COLUMNS, TRANSACTION_COLUMNS
from riskgrove.sources.deliveries import Delivery
from riskgrove.sources.store import Version

log = logging.getLogger(__name__)

# Error codes for invalid lines, most severe first.
_ERROR_CODES = ("MALFORMED", "BAD_INTEGER", "BAD_NUMBER")
_LOADED_SCHEMA = "file_id bigint, line_id bigint, " + ", ".join(
    f"{name} {dtype}" for name, dtype in TRANSACTION_COLUMNS.items()
)


def check_headers(files: DataFrame) -> DataFrame:
    """Validate each file's header.

    Adds ``status`` (OK, NOT_FOUND or MISSING_COLUMNS), ``missing_columns``, ``has_flag_column`` and
    ``names``. Names must match exactly; column order, duplicates and extra columns are ignored.
    """
    required = sql.text_array(REQUIRED_COLUMNS)
    names = csv_fields.parse_header_names("header")
    return (
        files.selectExpr(
            "file_id",
            "file_name",
            r"regexp_replace(header_line, r'\A\x{FEFF}', '') AS header",
        )
        .selectExpr(
            "file_id", "file_name", f"IF(header IS NULL, NULL, {names}) AS names"
        )
        .selectExpr(
            "*", f"array_join(array_except({required}, names), ',') AS missing_columns"
        )
        .selectExpr(
            "*",
            f"array_contains(names, '{OPTIONAL_COLUMN}') AS has_flag_column",
            "IF(names IS NULL, 'NOT_FOUND', IF(missing_columns = '', 'OK', 'MISSING_COLUMNS')) AS status",
        )
    )


def require_valid_headers(files: DataFrame) -> None:
    """Raise ``FileNotFoundError`` or ``MissingColumnsError`` for the first file that fails header validation."""
    failed = check_headers(files).filter("status != 'OK'").orderBy("file_id").first()
    if failed and failed.status == "NOT_FOUND":
        raise FileNotFoundError(f"Transaction file not found: {failed.file_name}")
    if failed:
        raise MissingColumnsError(failed.file_name, failed.missing_columns.split(","))


def _with_column_positions(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-blank lines of the given files with each column's index (-1 if the column is missing)."""
    layouts = headers.selectExpr(
        "file_id",
        "size(names) AS n_names",
        f"names = {sql.text_array(TRANSACTION_COLUMNS)} AS has_usual_header",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {name}_at"
            for name in TRANSACTION_COLUMNS
        ),
    )
    return lookup_join(
        lines.filter("trim(line_text) != ''"), layouts, ["file_id"], spread_by="line_id"
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into ``fields`` and extract each transaction column as a string."""
    unquoted_exprs = {
        name: csv_fields.unquote(f"get(fields, {name}_at)")
        for name in TRANSACTION_COLUMNS
    }
    nullable_exprs = {
        name: csv_fields.null_if_missing(f"{name}_text") for name in TRANSACTION_COLUMNS
    }
    return (
        lines.selectExpr("*", f"{csv_fields.split_fields('line_text')} AS fields")
        .selectExpr(
            "*", *(f"{expr} AS {name}_text" for name, expr in unquoted_exprs.items())
        )
        .selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in nullable_exprs.items())
        )
    )


def _first_error_sql() -> str:
    """Build SQL for a parsed line's most severe error (leftmost column on ties), or null if the line is valid."""
    checks = [
        ("MALFORMED", "0", "string(NULL)", "fields IS NULL OR size(fields) > n_names")
    ]
    for name, dtype in TRANSACTION_COLUMNS.items():
        if dtype == "double":
            checks.append(
                (
                    "BAD_NUMBER",
                    f"{name}_at",
                    sql.text(name),
                    csv_fields.is_invalid_number(name),
                )
            )
        elif dtype != "string":
            is_invalid = (
                f"{name}_at >= 0 AND {csv_fields.is_invalid_integer(name, dtype)}"
            )
            checks.append(("BAD_INTEGER", f"{name}_at", sql.text(name), is_invalid))

    error_exprs = []
    for reason, position, column, is_invalid in checks:
        error = sql.struct(
            rank=str(_ERROR_CODES.index(reason)),
            place=position,
            reason=sql.text(reason),
            column_name=column,
        )
        error_exprs.append(f"IF({is_invalid}, {error}, NULL)")
    return f"least({', '.join(error_exprs)})"


def _lines_to_validate(delivery: Delivery) -> DataFrame:
    """Return the lines of files with valid headers, adding ``is_plain``: a regex fast path that most lines match."""
    lines = _with_column_positions(
        delivery.lines, check_headers(delivery.files).filter("status = 'OK'")
    )
    is_plain = csv_fields.is_plain_line("line_text", TRANSACTION_COLUMNS.values())
    return lines.selectExpr("*", f"has_usual_header AND {is_plain} AS is_plain")


def bad_lines(delivery: Delivery) -> DataFrame:
    """Return the invalid lines that prevent a file with a valid header from loading.

    ``reason`` is the first match among MALFORMED (extra fields or broken quoting), BAD_INTEGER
    and BAD_NUMBER, and ``column_name`` is the leftmost column with that error.
    """
    fields = _with_fields(_lines_to_validate(delivery).filter("NOT is_plain"))
    validated = fields.selectExpr(
        "line_id", "file_id", "line_text", f"{_first_error_sql()} AS fault"
    )
    # Use a generator: a filter would be pushed down below the projections and re-split the line for every check.
    invalid_lines = validated.selectExpr(
        "line_id",
        "file_id",
        "line_text",
        "inline(IF(fault IS NULL, NULL, array(fault)))",
    )
    return invalid_lines.select(
        "line_id", "file_id", "reason", "column_name", "line_text"
    )


def validate_files(files: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return each file's ``status`` (LOADED, NOT_FOUND, MISSING_COLUMNS or BAD_VALUES), ``n_bad_lines`` and ``cause``.

    Args:
        quarantined: The output of ``bad_lines`` for the same files.
    """
    errors_by_file = quarantined.groupBy("file_id").agg(
        F.count("*").alias("n_bad_lines"),
        F.expr(
            "min_by(concat_ws(' in ', reason, column_name), line_id) AS first_fault"
        ),
    )
    cause = """CASE
        WHEN status = 'NOT_FOUND' THEN 'the file does not exist'
        WHEN status = 'MISSING_COLUMNS' THEN concat('the header lacks ', missing_columns)
        ELSE concat(n_bad_lines, ' unreadable line(s), first ', first_fault)
    END"""
    return (
        check_headers(files)
        .join(errors_by_file, "file_id", "left")
        .selectExpr(
            "file_id",
            "file_name",
            "IF(status != 'OK', status, IF(n_bad_lines > 0, 'BAD_VALUES', 'LOADED')) AS status",
            "coalesce(n_bad_lines, 0) AS n_bad_lines",
            f"{cause} AS cause",
        )
    )


def load_delivery(delivery: Delivery, version: Version) -> DataFrame:
    """Parse every line once and return the ``loaded_transactions``. Each rejected file is logged with its cause.

    Writes the ``parsed``, ``bad_lines`` and ``files`` (per-file validation results) tables to ``version``.
    """
    cast_exprs = (
        f"try_cast({name} AS {dtype}) AS {name}"
        for name, dtype in TRANSACTION_COLUMNS.items()
    )
    validated = _with_fields(_lines_to_validate(delivery)).selectExpr(
        "*", f"IF(is_plain, NULL, {_first_error_sql()}) AS fault"
    )
    parsed = validated.selectExpr(
        "file_id",
        "line_id",
        *cast_exprs,
        "fault",
        "nvl2(fault, line_text, NULL) AS line_text",
    )
    invalid_lines = version.write("parsed", parsed).filter("line_text IS NOT NULL")
    quarantined = invalid_lines.select(
        "line_id", "file_id", "fault.reason", "fault.column_name", "line_text"
    )
    file_statuses = version.append(
        "files", validate_files(delivery.files, version.write("bad_lines", quarantined))
    )
    for rejected in (
        refused_files(file_statuses).select("file_name", "cause").toLocalIterator()
    ):
        log.warning("Refused %s: %s", rejected.file_name, rejected.cause)
    return loaded_transactions(version)


def refused_files(file_statuses: DataFrame) -> DataFrame:
    """Filter the output of ``validate_files`` to the rejected files."""
    return file_statuses.filter("status != 'LOADED'")


def loaded_transactions(version: Version) -> DataFrame:
    """Return ``file_id``, ``line_id`` and the eleven typed columns for every line of the accepted files."""
    rejected = refused_files(version.read("files", "file_id bigint, status string"))
    return lookup_join(
        version.read("parsed", _LOADED_SCHEMA),
        rejected,
        ["file_id"],
        spread_by="line_id",
        how="left_anti",
    )


def require_loadable(file_statuses: DataFrame) -> None:
    """Raise ``LoadError`` if every file was rejected."""
    if file_statuses.filter("status = 'LOADED'").isEmpty():
        raise LoadError(
            "No transaction file could be loaded, so there are no customers to screen."
        )
