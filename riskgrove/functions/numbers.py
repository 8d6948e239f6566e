"""Expressions for monetary amounts that may be null, NaN or infinite.

Each function takes column names or SQL expressions. Functions named ``*_sql`` also return SQL strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_sql(value: str, otherwise: str = "NULL") -> str:
    """Return ``value`` if finite, else ``otherwise``. Spark orders NaN above infinity, so one check covers both."""
    return f"IF(abs({value}) < double('inf'), {value}, {otherwise})"


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(finite_sql(value))


def is_finite(*values: str) -> Column:
    """Check whether all values are finite."""
    return F.expr(
        " AND ".join(
            f"{value} > double('-inf') AND {value} < double('inf')" for value in values
        )
    )


def is_positive(*values: str) -> Column:
    """Check whether all values are finite and greater than zero."""
    return F.expr(
        " AND ".join(f"{value} > 0 AND {value} < double('inf')" for value in values)
    )


def sum_finite(value: str) -> Column:
    """Return the aggregate sum of the finite values, or 0 if there are none."""
    return F.expr(f"coalesce(sum({finite_sql(value)}), 0)")


def round_to_cents(value: str) -> Column:
    """Round to the nearest cent, falling back to slow decimal rounding for very large values and near half cents."""
    cents = f"({value}) * 100"
    use_fast_path = f"abs({cents}) < 1e13 AND abs({cents} - rint({cents})) < 0.49"
    return F.expr(f"IF({use_fast_path}, rint({cents}) / 100, round({value}, 2))")


def share(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return F.expr(f"try_divide({numerator}, {denominator})")
