"""Single-pass approximate aggregations with bounded error, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrove.config import DEFAULTS
from riskgrove.functions import sql
from riskgrove.functions.numbers import finite_sql
from riskgrove.functions.steps import day_no
from riskgrove.operators.profiles import filter_with_sender
from riskgrove.operators.tallies import aggregate_rows
from riskgrove.schema import CUSTOMER, CUSTOMER_FEATURES, RECEIVER

# The relative rank error of approximate percentiles is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8% and never exceeds 16 KB.
HLL_PRECISION = 14


def _distinct_sketch(col_name: str) -> Column:
    # Hash the values first: hll_sketch_agg skips empty strings, which are valid account names.
    return F.expr(
        f"hll_sketch_agg(IF({col_name} IS NULL, NULL, xxhash64({col_name})), {HLL_PRECISION})"
    )


def flag_by_approximate_threshold(
    scored: DataFrame, contamination_rate: float = DEFAULTS.contamination_rate
) -> DataFrame:
    """Add ``is_anomaly`` and a ``threshold`` with bounded rank error, computed in one pass over materialized scores."""
    threshold = sql.number(
        scored.agg(
            F.percentile_approx("score", 1 - contamination_rate, RANK_ACCURACY)
        ).first()[0]
    )
    return scored.selectExpr(
        "*", f"{threshold} AS threshold", f"int(score > {threshold}) AS is_anomaly"
    )


def feature_percentiles(
    profiles: DataFrame,
    features: Sequence[str] = CUSTOMER_FEATURES,
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of each feature's finite values."""
    quantiles = sql.array(sql.number(percent / 100) for percent in percents)
    feature_exprs = {
        name: finite_sql(f"double({sql.identifier(name)})") for name in features
    }
    row_specs = (
        {
            "feature": sql.text(name),
            "n_values": f"count({expr})",
            "estimates": f"percentile_approx({expr}, {quantiles}, {RANK_ACCURACY})",
        }
        for name, expr in feature_exprs.items()
    )
    return (
        aggregate_rows(profiles, row_specs)
        .selectExpr("*", f"posexplode({sql.array(map(str, percents))}) AS (place, pct)")
        .selectExpr("feature", "pct", "n_values", "estimates[place] AS estimate")
    )


def _frequent_account_sql(
    transactions: DataFrame, col_name: str, min_share: float
) -> str:
    """Build SQL returning the account in ``col_name`` if it may have ``min_share`` of non-null rows, else null."""
    hashes = transactions.filter(f"{col_name} IS NOT NULL").selectExpr(
        f"xxhash64({col_name}) AS account"
    )
    (candidates,) = hashes.freqItems(["account"], min_share / 2).first()
    is_candidate = sql.is_in(f"xxhash64({col_name})", map(sql.number, candidates))
    return f"IF({is_candidate}, {col_name}, NULL)"


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the senders and receivers that make up at least ``min_share`` of their column's non-null values.

    A frequent-items sketch yields a bounded candidate list with no false negatives. Only the
    candidates are then counted, so neither pass shuffles the long tail of accounts.
    """
    stack_expr = f"""stack(2,
        'SENDER', {CUSTOMER} IS NOT NULL, {_frequent_account_sql(transactions, CUSTOMER, min_share)},
        'RECEIVER', {RECEIVER} IS NOT NULL, {_frequent_account_sql(transactions, RECEIVER, min_share)}
    ) AS (side, is_named, account)"""
    return (
        transactions.selectExpr(stack_expr)
        .filter("is_named")
        .groupBy("side", "account")
        .agg(F.count("*").alias("rows_estimate"))
        .selectExpr(
            "side",
            "account",
            "sum(rows_estimate) OVER (PARTITION BY side) AS side_rows",
            "rows_estimate",
        )
        .filter(f"account IS NOT NULL AND rows_estimate >= {min_share} * side_rows")
    )


def active_customers_by_day(
    transactions: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate distinct senders per day and over the trailing window by merging daily HLL sketches."""
    return (
        transactions.groupBy(day_no())
        .agg(F.count("*").alias("n"), _distinct_sketch(CUSTOMER).alias("senders"))
        .selectExpr("*", f"explode(sequence(0, {trailing_days - 1:d})) AS age")
        .groupBy(F.expr("day_no + age AS day_no"))
        .agg(
            F.expr("max(IF(age = 0, n, NULL)) AS n_transactions"),
            F.expr(
                "max(IF(age = 0, hll_sketch_estimate(senders), NULL)) AS day_estimate"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(senders)) AS week_estimate"),
        )
        .filter("n_transactions IS NOT NULL")
    )


def destination_sketches(transactions: DataFrame) -> DataFrame:
    """Build a bounded-size HLL sketch of each customer's receivers. Low-cardinality sketches take a few bytes."""
    return (
        filter_with_sender(transactions)
        .groupBy(CUSTOMER)
        .agg(_distinct_sketch(RECEIVER).alias("destinations"))
    )


def update_destination_sketches(
    sketches: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Merge new transactions into existing sketches. The update is idempotent."""
    combined = sketches.unionByName(destination_sketches(transactions))
    return combined.groupBy(CUSTOMER).agg(
        F.hll_union_agg("destinations").alias("destinations")
    )


def estimate_destinations(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct receivers per customer."""
    return sketches.select(
        CUSTOMER, F.hll_sketch_estimate("destinations").alias("destinations_estimate")
    )
