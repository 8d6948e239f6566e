"""Pairwise Pearson correlations between features, each computed over the rows where both values are finite."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgrove.functions import sql
from riskgrove.functions.moments import PairMoments
from riskgrove.functions.numbers import finite_sql
from riskgrove.schema import CUSTOMER_FEATURES
from riskgrove.workspace import local_table

Pairs = Sequence[tuple[int, int]]

_PARTIAL_COLUMNS = (
    "n",
    "ab",
    "aa",
    "mean_a",
    "unit_a",
    "min_a",
    "max_a",
    "bb",
    "mean_b",
    "unit_b",
    "min_b",
    "max_b",
)
_PARTIAL_SCHEMA = "pair bigint, " + ", ".join(
    f"{name} double" for name in _PARTIAL_COLUMNS
)
_RESCALE_FACTORS = {
    "mean_a": "to_a",
    "mean_b": "to_b",
    "aa": "to_a * to_a",
    "bb": "to_b * to_b",
    "ab": "to_a * to_b",
}


def _partial_moments(
    profiles: DataFrame, features: Sequence[str], pairs: Pairs
) -> DataFrame:
    """Compute moments per partition and feature pair. Built-in aggregates over all pairs take about four times as long."""
    a, b = np.array(pairs, dtype=int).reshape(-1, 2).T
    n_features = len(features)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = PairMoments(n_features)
        for batch in batches:
            moments.add(
                np.array(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                )
            )
        values = [np.arange(len(a)), moments.n[a, b], moments.products[a, b]]
        for side in ((a, b), (b, a)):
            values += [
                stat[side]
                for stat in (
                    moments.squares,
                    moments.mean,
                    moments.unit,
                    moments.low,
                    moments.high,
                )
            ]
        yield pa.record_batch(values, names=["pair", *_PARTIAL_COLUMNS])

    feature_values = profiles.selectExpr(
        *(f"double({sql.identifier(name)})" for name in features)
    )
    return feature_values.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA).filter(
        "n > 0"
    )


def _correlate(profiles: DataFrame, features: Sequence[str], pairs: Pairs) -> DataFrame:
    """Return one correlation per pair of indices into ``features``, merging partial moments around the global means."""
    pair_window = "OVER (PARTITION BY pair)"
    denominator = (
        "sqrt(sum(aa + n * gap_a * gap_a)) * sqrt(sum(bb + n * gap_b * gap_b))"
    )
    coefficient = finite_sql(f"try_divide(sum(ab + n * gap_a * gap_b), {denominator})")
    # Rounding error can give a constant feature a tiny variance, so compare min and max instead.
    both_vary = "min(min_a) < max(max_a) AND min(min_b) < max(max_b)"
    correlations = (
        _partial_moments(profiles, features, pairs)
        .selectExpr(
            "*",
            *(
                f"unit_{side} / max(unit_{side}) {pair_window} AS to_{side}"
                for side in "ab"
            ),
        )
        .withColumns(
            {
                name: F.expr(f"{name} * {factor}")
                for name, factor in _RESCALE_FACTORS.items()
            }
        )
        .selectExpr(
            "*",
            f"mean_a - sum(n * mean_a) {pair_window} / sum(n) {pair_window} AS gap_a",
            f"mean_b - sum(n * mean_b) {pair_window} / sum(n) {pair_window} AS gap_b",
        )
        .groupBy("pair")
        .agg(
            F.expr("bigint(sum(n)) AS n"),
            F.expr(f"IF({both_vary}, {coefficient}, NULL) AS r"),
        )
    )
    pair_names = [
        (pair_id, features[a], features[b]) for pair_id, (a, b) in enumerate(pairs)
    ]
    return (
        local_table(
            profiles.sparkSession,
            pair_names,
            "pair bigint, feature_a string, feature_b string",
        )
        .join(F.broadcast(correlations), "pair", "left")
        .selectExpr(
            "feature_a",
            "feature_b",
            "coalesce(n, 0) AS n_customers",
            "IF(abs(r) > 1 OR feature_a = feature_b, sign(r), r) AS correlation",
        )
    )


def correlation_matrix(
    profiles: DataFrame, features: Sequence[str] = CUSTOMER_FEATURES
) -> DataFrame:
    """Return the correlation of every ordered pair of features; null where either is constant."""
    lower_triangle = [(a, b) for a in range(len(features)) for b in range(a + 1)]
    symmetric_pairs = "array_distinct(array(array(feature_a, feature_b), array(feature_b, feature_a)))"
    return (
        _correlate(profiles, features, lower_triangle)
        .selectExpr(
            f"explode({symmetric_pairs}) AS names", "n_customers", "correlation"
        )
        .selectExpr(
            "names[0] AS feature_a",
            "names[1] AS feature_b",
            "n_customers",
            "correlation",
        )
    )


def rank_correlated_pairs(
    profiles: DataFrame, features: Sequence[str] = CUSTOMER_FEATURES
) -> DataFrame:
    """Rank unordered pairs of distinct features by absolute correlation, rounded to two decimals as in a heat map."""
    below_diagonal = [(a, b) for a in range(len(features)) for b in range(a)]
    is_defined = F.isnotnull("correlation")
    rank_window = Window.partitionBy(is_defined).orderBy(
        F.round(F.abs("correlation"), 2).desc()
    )
    rank = F.when(is_defined, F.rank().over(rank_window))
    return (
        _correlate(profiles, features, below_diagonal)
        .drop("n_customers")
        .withColumn("redundancy_rank", rank)
    )
