"""Check that literals and identifiers round-trip through generated SQL."""

from math import inf

import numpy as np
from pyspark.sql import functions as F

from riskgrove.functions import sql
from riskgrove.functions.numbers import round_to_cents
from riskgrove.operators.tallies import aggregate_rows


def test_literals_round_trip(spark):
    numbers = [0.1 + 0.2, -inf, 5e-324, np.float64(1 / 3), -(2**63), None]
    strings = ["", "it's", "back\\slash\\", "two\nlines"]
    row = (
        spark.range(1)
        .selectExpr(*map(sql.number, numbers), *map(sql.text, strings))
        .first()
    )
    assert list(row) == [*numbers, *strings]


def test_identifier_escapes_special_characters(spark):
    name = "odd.`name` here"
    assert spark.range(7, 8).toDF(name).selectExpr(sql.identifier(name)).first()[0] == 7


def test_round_to_cents_matches_decimal_rounding_across_magnitudes(spark):
    amounts = spark.range(300_000).selectExpr(
        "hash(id) % 2000 / 1000 + pow(10, id % 18) * (id % 7 - 3) AS x"
    )
    assert amounts.filter(round_to_cents("x") != F.round("x", 2)).count() == 0


def test_aggregate_rows_returns_one_row_per_spec_even_on_empty_input(spark):
    row_specs = [
        {"above": str(threshold), "n": f"count_if(id > {threshold})"}
        for threshold in (0, 7)
    ]
    assert dict(aggregate_rows(spark.range(10), row_specs).collect()) == {0: 9, 7: 2}
    assert dict(aggregate_rows(spark.range(0), row_specs).collect()) == {0: 0, 7: 0}
