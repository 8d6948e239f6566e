"""Exact Kolmogorov-Smirnov distances between the profiles of consecutive periods.

Sorting every value of every feature would be the most expensive step of any job. Instead, a histogram
identifies the few candidate bins where the two CDFs can differ the most. Only those bins keep individual
values; every other bin is collapsed to a single value, which doesn't change the maximum difference.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.functions import sql
from riskgrove.operators.joins import lookup_join
from riskgrove.operators.ordering import with_running_totals
from riskgrove.operators.scaling import clean_features
from riskgrove.schema import CUSTOMER, CUSTOMER_FEATURES
from riskgrove.workspace import materialize, with_group_values

# Features are compared at six decimals, so that rounding noise doesn't count as drift.
_ROUNDED_VALUE_SQL = (
    "IF(abs(raw) < 1e12, sign(raw) * floor(abs(raw) * 1e6 + 0.5) / 1e6, raw)"
)
# Bins are 0.4% wide on a log scale, so the range of a double bounds the number of bins.
_BIN_INDEX_SQL = "floor(sign(value) * log1p(abs(value)) * 256)"
# Larger than the rounding error of a CDF value, so that rounding never prunes a candidate bin.
_TOLERANCE = 1e-9

# A curve is the difference between a feature's empirical CDFs in one period and in the previous period.
_CURVE_KEYS = ["period", "place"]
_BIN_KEYS = [*_CURVE_KEYS, "cell"]


def _unpivot_features(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per profile and feature, with the feature index (``place``), rounded ``value`` and bin (``cell``)."""
    feature_array = sql.array(map(sql.identifier, features))
    return (
        clean_features(profiles, [CUSTOMER, "period"], features)
        .selectExpr(CUSTOMER, "period", f"posexplode({feature_array}) AS (place, raw)")
        .selectExpr(CUSTOMER, *_CURVE_KEYS, f"{_ROUNDED_VALUE_SQL} AS value")
        .selectExpr("*", f"{_BIN_INDEX_SQL} AS cell")
    )


def _count_current_and_previous(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per key, as ``now`` in their own period and as ``before`` in the next."""
    stack_sql = (
        "stack(2, period, count, 0L, period + 1, 0L, count) AS (period, now, before)"
    )
    return (
        values.groupBy(*keys)
        .count()
        .selectExpr("* EXCEPT (period)", stack_sql)
        .groupBy(*keys)
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )


def _find_candidate_bins(histogram: DataFrame) -> DataFrame:
    """Return the bins, for both periods, in which the CDF difference could exceed its maximum over all bin edges."""
    return (
        histogram.selectExpr(
            "*", "now / n_customers AS rise", "before / n_previous_customers AS fall"
        )
        .selectExpr(
            "*",
            "sum(rise - fall) OVER (PARTITION BY period, place ORDER BY cell) AS gap",
        )
        .selectExpr("*", "max(abs(gap)) OVER (PARTITION BY period, place) AS largest")
        .filter(f"greatest(gap + fall, rise - gap) > largest - {_TOLERANCE}")
        .selectExpr(
            "explode(array(period - 1, period)) AS period",
            "place",
            "cell",
            "true AS is_contested",
        )
        .distinct()
    )


def compute_period_drift(
    profiles: DataFrame, period_col: str, features: Sequence[str] = CUSTOMER_FEATURES
) -> DataFrame:
    """Compute the KS distance of each cleaned feature between each period and the previous one.

    Args:
        profiles: Materialized customer profiles, with the period number in the integer column named by ``period_col``.
    """
    profiles = profiles.withColumnRenamed(period_col, "period")
    sizes = dict(profiles.groupBy("period").count().collect())
    size_pairs = {
        period: (size, sizes[period - 1])
        for period, size in sizes.items()
        if period - 1 in sizes
    }

    def with_period_sizes(df: DataFrame) -> DataFrame:
        return with_group_values(
            df, "period", size_pairs, "n_customers bigint, n_previous_customers bigint"
        )

    values = _unpivot_features(profiles, features)
    candidate_bins = materialize(
        _find_candidate_bins(
            with_period_sizes(_count_current_and_previous(values, _BIN_KEYS))
        ),
        "cells",
    )
    flagged = lookup_join(
        values, candidate_bins, _BIN_KEYS, spread_by=CUSTOMER, how="left"
    )
    collapsed = flagged.withColumn("value", F.expr("IF(is_contested, value, NULL)"))
    value_counts = _count_current_and_previous(collapsed, [*_BIN_KEYS, "value"])
    cumulative_counts = with_running_totals(
        value_counts,
        ["cell", "value"],
        {"now_so_far": "now", "before_so_far": "before"},
        _CURVE_KEYS,
    )
    return (
        with_period_sizes(cumulative_counts)
        .groupBy(*_CURVE_KEYS, "n_customers", "n_previous_customers")
        .agg(
            F.expr(
                "max(abs(now_so_far / n_customers - before_so_far / n_previous_customers)) AS ks_distance"
            )
        )
        .withColumn("place", F.expr(f"{sql.text_array(features)}[place]"))
        .withColumnsRenamed({"period": period_col, "place": "feature"})
    )
