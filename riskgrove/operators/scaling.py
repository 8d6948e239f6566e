"""Feature cleaning and standardisation."""

import logging
import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskgrove.errors import NoCustomersError
from riskgrove.functions import sql
from riskgrove.functions.numbers import finite_sql
from riskgrove.operators.tallies import aggregate_rows
from riskgrove.workspace import local_table, with_group_values

log = logging.getLogger(__name__)

VECTOR_COLUMN = "feature_vector"
POPULATION_COLUMN = "population"

# Dividing by a power of two is exact; this one is large enough to keep the square of any double from overflowing.
_OVERFLOW_SCALE = 2.0**600


def _cleaned_feature_sql(feature: str) -> str:
    return finite_sql(f"double({sql.identifier(feature)})", otherwise="0")


def _standardised_feature_sql(feature: str, mean: str, scale: str) -> str:
    return f"({_cleaned_feature_sql(feature)} - {mean}) / {scale}"


def clean_features(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select the keys and the features cast to double, replacing null, NaN and infinite feature values with 0."""
    return df.selectExpr(
        *keys,
        *(
            f"{_cleaned_feature_sql(name)} AS {sql.identifier(name)}"
            for name in features
        ),
    )


@dataclass(frozen=True)
class Scaler:
    """Mean and population standard deviation of each cleaned feature. A constant feature has scale 1."""

    features: tuple[str, ...]
    n_rows: int
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def identity(cls, features: Sequence[str]) -> "Scaler":
        """Create a scaler that only cleans, for a forest whose split thresholds are in unscaled feature units."""
        return cls(tuple(features), 0, (0.0,) * len(features), (1.0,) * len(features))

    def _per_feature(self) -> list[tuple[str, float, float]]:
        return list(zip(self.features, self.means, self.scales, strict=True))

    def _expressions(self) -> dict[str, str]:
        return {
            name: _standardised_feature_sql(name, sql.number(mean), sql.number(scale))
            for name, mean, scale in self._per_feature()
        }

    def vector(self) -> Column:
        """Return the standardised features as an array column."""
        return F.expr(sql.array(self._expressions().values()))

    def transform(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Select the keys and the standardised features, keeping their column names."""
        scaled_exprs = (
            f"{expr} AS {sql.identifier(name)}"
            for name, expr in self._expressions().items()
        )
        return df.selectExpr(*keys, *scaled_exprs)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scaler parameters as a DataFrame with one row per feature."""
        rows = [
            (name, self.n_rows, mean, scale)
            for name, mean, scale in self._per_feature()
        ]
        return local_table(
            spark, rows, "feature string, n_customers bigint, mean double, scale double"
        )


def _mean_and_scale_sql(value: str, unit: str) -> str:
    """Build a SQL aggregate for the mean and scale of a value expressed in multiples of ``unit``."""
    constant = sql.struct(mean=f"min({value}) * {unit}", scale="1D")
    varying = sql.struct(
        mean=f"avg({value}) * {unit}", scale=f"stddev_pop({value}) * {unit}"
    )
    return f"IF(min({value}) = max({value}), {constant}, {varying})"


def _compute_moments(
    df: DataFrame, features: Sequence[str], by: str | None, unit: float
) -> dict[Hashable, Row]:
    """Collect each group's row count (``n_rows``) and the mean and scale of every feature (``moments``)."""
    keys = [by] if by else []
    unit_sql = sql.number(unit)
    values = df.selectExpr(
        *keys,
        *(
            f"{_cleaned_feature_sql(name)} / {unit_sql} AS {sql.identifier(name)}"
            for name in features
        ),
    )
    moments = sql.array(
        _mean_and_scale_sql(sql.identifier(name), unit_sql) for name in features
    )
    rows = (
        values.groupBy(*keys)
        .agg(F.expr("count(*) AS n_rows"), F.expr(f"{moments} AS moments"))
        .collect()
    )
    return {row[by] if by else None: row for row in rows if row.n_rows}


def _has_overflowed(moments: Row) -> bool:
    return not (math.isfinite(moments.mean) and math.isfinite(moments.scale))


def fit_scalers(
    df: DataFrame, features: Sequence[str], by: str | None
) -> dict[Hashable, Scaler]:
    """Fit a scaler per group of a low-cardinality column in one pass, with a second, rescaled pass only on overflow."""
    unscaled = rescaled = _compute_moments(df, features, by, unit=1.0)
    if any(
        _has_overflowed(moments)
        for stats in unscaled.values()
        for moments in stats.moments
    ):
        rescaled = _compute_moments(df, features, by, _OVERFLOW_SCALE)
    scalers = {}
    for group, stats in unscaled.items():
        candidates = zip(stats.moments, rescaled[group].moments, strict=True)
        means, scales = zip(
            *(
                fallback if _has_overflowed(raw) else raw
                for raw, fallback in candidates
            ),
            strict=True,
        )
        scalers[group] = Scaler(
            tuple(features),
            stats.n_rows,
            means,
            tuple(scale or 1.0 for scale in scales),
        )
    return scalers


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit one scaler on all rows; raise ``NoCustomersError`` if the input is empty."""
    scalers = fit_scalers(df, features, by=None)
    if not scalers:
        raise NoCustomersError()
    return scalers[None]


def with_group_vectors(
    df: DataFrame, scalers: Mapping[Hashable, Scaler], by: str, features: Sequence[str]
) -> DataFrame:
    """Add ``feature_vector`` using each group's scaler, and ``population``, the number of rows it was fitted on."""
    params = {
        group: (scaler.n_rows, scaler.means, scaler.scales)
        for group, scaler in scalers.items()
    }
    joined = with_group_values(
        df,
        by,
        params,
        f"{POPULATION_COLUMN} bigint, _means array<double>, _scales array<double>",
    )
    scaled_exprs = (
        _standardised_feature_sql(name, f"_means[{index}]", f"_scales[{index}]")
        for index, name in enumerate(features)
    )
    return joined.selectExpr(
        "* EXCEPT (_means, _scales)", f"{sql.array(scaled_exprs)} AS {VECTOR_COLUMN}"
    )


def nonfinite_counts(features: Sequence[str]) -> dict[str, str]:
    """Build SQL aggregates that count the total, missing and infinite values of the given features."""
    columns = [sql.identifier(name) for name in features]
    return {
        "n_cells": f"count(*) * {len(columns)}",
        "n_nan": sql.total(
            f"count_if({column} IS NULL OR isnan({column}))" for column in columns
        ),
        "n_inf": sql.total(
            f"count_if(abs({column}) = double('inf'))" for column in columns
        ),
    }


def warn_of_nonfinite(counts: Mapping[str, int]) -> None:
    """Log a warning if the given ``nonfinite_counts`` show that cleaning replaces any value."""
    if counts["n_nan"] or counts["n_inf"]:
        log.warning(
            "%(n_nan)d missing and %(n_inf)d infinite feature values of %(n_cells)d are replaced by 0",
            counts,
        )


def audit_nonfinite(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the values that cleaning sets to zero, per feature and overall (``ALL``), and warn if there are any."""
    scopes = {**{name: [name] for name in features}, "ALL": features}
    audit = aggregate_rows(
        df,
        (
            {"feature": sql.text(name), **nonfinite_counts(scope)}
            for name, scope in scopes.items()
        ),
    )
    rows = audit.collect()
    warn_of_nonfinite(rows[-1].asDict())
    return local_table(df.sparkSession, rows, audit.schema)


def describe_matrix(scaled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return a standardised matrix's shape, constant column count, and overall mean and standard deviation."""
    columns = [sql.identifier(name) for name in features]
    n_constant = sql.count_true(f"min({column}) = max({column})" for column in columns)
    sum_of_squares = sql.total(f"{column} * {column}" for column in columns)
    return scaled.selectExpr(
        "count(*) AS n_customers",
        f"{len(columns)} AS n_features",
        f"{n_constant} AS n_constant_features",
        f"avg({sql.total(columns)}) / {len(columns)} AS mean",
        f"avg({sum_of_squares}) / {len(columns)} AS mean_square",
    ).selectExpr(
        "n_customers",
        "n_features",
        "n_constant_features",
        "round(mean, 4) AS cell_mean",
        "round(sqrt(greatest(mean_square - mean * mean, 0)), 4) AS cell_std",
    )
