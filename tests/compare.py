"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from riskgrove.plans.catalog import build_sql_statement

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(data_dir, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB against the tables in ``data_dir`` and return the result's schema and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        schema_rows = conn.sql(f"DESCRIBE {statement}").fetchall()
        dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return dtypes, conn.sql(statement).fetchall()


def sql_rows(data_dir, query: str) -> list[tuple]:
    """Run a query's SQL statement in DuckDB and return the rows."""
    return run_sql(data_dir, build_sql_statement(query))[1]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} in place of {expected_row}"


def assert_matches_sql(result: DataFrame, query: str, data_dir) -> None:
    """Assert that ``result`` has the same columns, types and rows as the query's SQL statement returns in DuckDB."""
    expected_dtypes, expected_rows = run_sql(data_dir, build_sql_statement(query))
    assert (
        result.dtypes == expected_dtypes
    ), f"{result.dtypes} in place of {expected_dtypes}"
    assert_same_rows(result, expected_rows)
