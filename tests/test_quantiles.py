"""Compare exact quantiles with sort-based reference results."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskgrove.operators.quantiles import UNIT_RANGE, OrderStatistics
from riskgrove.workspace import local_table

QUANTILE_LEVELS = [Fraction(percent, 100) for percent in (0, 25, 50, 99, 100)]
shares = st.one_of(st.sampled_from([0.0, 0.5, 1.0]), st.floats(1e-6, 1))


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(shares, min_size=1, max_size=80), shares)
def test_quantiles_and_cumulative_counts_match_reference(spark, values, limit):
    order_stats = OrderStatistics(
        local_table(spark, zip(values), "x double"), "x", within=UNIT_RANGE, cells=8
    )
    assert order_stats.quantiles(QUANTILE_LEVELS)[None] == pytest.approx(
        np.quantile(values, [float(q) for q in QUANTILE_LEVELS]), abs=1e-14
    )
    assert order_stats.counts_up_to({None: [limit]})[None] == [
        sum(value <= limit for value in values)
    ]


def test_quantile_at_integer_rank_returns_exact_value(spark):
    df = spark.range(101).selectExpr("sqrt(id / 100) AS x")
    assert OrderStatistics(df, "x").quantiles([Fraction(29, 100)])[None] == [0.29**0.5]


def test_quantiles_are_computed_per_group_with_skewed_values(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id < 20000, 'a', 'b') AS kind", "IF(id % 3 = 0, 0.5, id / 30000) AS x"
    )
    order_stats = OrderStatistics(df, "x", by="kind", cells=16)
    rows = df.collect()
    for kind, actual in order_stats.quantiles(QUANTILE_LEVELS).items():
        group_values = [row.x for row in rows if row.kind == kind]
        assert actual == pytest.approx(
            np.quantile(group_values, [float(q) for q in QUANTILE_LEVELS])
        )
    assert order_stats.sizes == {"a": 20_000, "b": 10_000}


def test_integers_beyond_double_precision_stay_exact(spark):
    values = [-(2**63), -5, 2**62, 2**62 + 1, 2**62 + 2, 2**62 + 3, 2**63 - 1]
    order_stats = OrderStatistics(local_table(spark, zip(values), "x bigint"), "x")
    assert order_stats.values_at({None: range(len(values))})[None] == values


def test_empty_input_returns_no_quantiles(spark):
    assert (
        OrderStatistics(local_table(spark, [], "x double"), "x").quantiles(
            QUANTILE_LEVELS
        )
        == {}
    )
