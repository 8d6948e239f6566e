"""Helpers for building SQL expression strings.

Wide projections, with several expressions for each of a dozen columns, are written as SQL strings. Spark
parses one in a single call, whereas every ``Column`` operation needs its own JVM round trip.
"""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def number(value: float | int | None) -> str:
    """Format ``value`` as a numeric literal without losing precision."""
    if value is None:
        return "double(NULL)"
    return (
        f"bigint('{value}')"
        if isinstance(value, int)
        else f"double('{float(value)!r}')"
    )


def text(value: str) -> str:
    """Format ``value`` as an escaped string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    elements_sql = ", ".join(expressions)
    return f"array({elements_sql})"


def text_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return array(map(text, values))


def struct(**fields: str) -> str:
    """Build a struct from the given expressions, using the keywords as field names."""
    fields_sql = ", ".join(
        f"{expression} AS {identifier(name)}" for name, expression in fields.items()
    )
    return f"struct({fields_sql})"


def is_in(expression: str, literals: Iterable[str]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``literals`` is empty."""
    literals_sql = ", ".join(literals)
    return f"({expression} IN ({literals_sql}))" if literals_sql else "false"


def total(terms: Iterable[str]) -> str:
    """Build the row-wise sum of the given expressions."""
    sum_sql = " + ".join(terms)
    return f"({sum_sql})"


def count_true(conditions: Iterable[str]) -> str:
    """Build a row-wise count of the conditions that are true."""
    return total(f"int({condition})" for condition in conditions)
