"""Aggregation helpers that compute multiple report rows in a single table scan."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from riskgrove.functions import sql
from riskgrove.functions.numbers import share


def aggregate_rows(df: DataFrame, row_specs: Iterable[Mapping[str, str]]) -> DataFrame:
    """Return one row per spec, even if ``df`` is empty. Each spec maps the same column names to SQL aggregates."""
    aggregates = sql.array(sql.struct(**spec) for spec in row_specs)
    return df.selectExpr(f"{aggregates} AS lines").selectExpr("inline(lines)")


def with_precision_and_recall(counts: DataFrame, n_flagged: str) -> DataFrame:
    """Add ``precision`` and ``recall`` from the true positive, flagged and fraud counts, and drop ``n_fraudulent``."""
    metrics = {
        "precision": share("n_true_positives", n_flagged),
        "recall": share("n_true_positives", "n_fraudulent"),
    }
    return counts.withColumns(metrics).drop("n_fraudulent")
