"""Behavioural profiles of customers and receivers.

Transactions are first aggregated into a *summary* of counts, sums and moments. Summaries of different
days or batches can be merged, and the features are derived from a summary, so batch runs,
backfills, merges and streams all share one definition.

NaN is treated as missing, infinities propagate, and strings are compared exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrove.functions import sql
from riskgrove.functions.numbers import finite_or_null, finite_sql
from riskgrove.functions.steps import day_no
from riskgrove.operators.joins import HotKeys, lookup_join, materialize_if_small
from riskgrove.schema import CUSTOMER, CUSTOMER_FEATURES, LABEL, MONEY_COLUMNS, RECEIVER

PROFILE_INPUTS = (
    CUSTOMER,
    RECEIVER,
    "type",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
)

# Measures aggregated in a summary. Each has a count, <measure>_n, and a sum in two parts, _coarse and _fine.
_MEASURE_EXPRESSIONS = {
    "amount": "amount",
    "balance": "oldbalanceOrg",
    "outflow": "oldbalanceOrg - newbalanceOrig",
}
_ADDITIVE_COLUMNS = (
    "total_transactions",
    "cashout_count",
    "transfer_count",
    *(
        f"{measure}_{part}"
        for measure in _MEASURE_EXPRESSIONS
        for part in ("n", "coarse", "fine")
    ),
)
# Scale factor per M2 column (sum of squared deviations from the mean amount). The second is the overflow fallback.
_M2_SCALES = {"amount_m2": sql.number(1.0), "amount_m2_scaled": sql.number(2.0**600)}
SUMMARY_COLUMNS = (
    *_ADDITIVE_COLUMNS,
    "amount_min",
    "amount_max",
    *_M2_SCALES,
    "unique_destinations",
)
# The low bits of a standard deviation depend on row order. Rounding them off keeps the features deterministic.
_UNSTABLE_BITS = 16
# A shuffled transaction of about 40 bytes takes roughly twenty times that in its task's hash tables.
_ROWS_PER_TASK = 250_000

# Just over half a cent: a larger difference changes the amount when rounded to cents.
_CENT_CHANGE_THRESHOLD = 0.0051


def filter_with_sender(transactions: DataFrame) -> DataFrame:
    """Return the transactions with a non-null sender."""
    return transactions.filter(f"{CUSTOMER} IS NOT NULL")


def _with_measure_values(transactions: DataFrame) -> DataFrame:
    """Drop transactions without a sender, then add type indicators and a value column for each measure."""
    values = (
        f"nanvl(double({source}), NULL) AS {measure}_value"
        for measure, source in _MEASURE_EXPRESSIONS.items()
    )
    counts = [
        "int(type <=> 'CASH_OUT') AS cashout_count",
        "int(type <=> 'TRANSFER') AS transfer_count",
    ]
    return filter_with_sender(transactions).selectExpr("*", *counts, *values)


def _with_summary_inputs(measures: DataFrame) -> DataFrame:
    """Add the per-row inputs of the summary aggregates to the output of ``_with_measure_values``.

    Monetary values are split into a multiple of 1/1024 and a remainder. For typical amounts both parts
    sum without rounding error, so totals don't depend on row order, partitioning or batching.
    """
    input_exprs = []
    for measure in _MEASURE_EXPRESSIONS:
        value = f"{measure}_value"
        fine = f"IF(abs({value}) < 1e12, {value} - rint({value} * 1024) / 1024, 0)"
        input_exprs += [
            f"int({value} IS NOT NULL) AS {measure}_n",
            f"coalesce({value} - {fine}, 0) AS {measure}_coarse",
            f"{fine} AS {measure}_fine",
        ]
    return measures.selectExpr("*", "1 AS total_transactions", *input_exprs)


def _summary_aggregates(unique_destinations_sql: str) -> list[Column]:
    return [
        *(F.expr(f"sum({name}) AS {name}") for name in _ADDITIVE_COLUMNS),
        F.expr("min(amount_value) AS amount_min"),
        F.expr("max(amount_value) AS amount_max"),
        *(
            F.expr(
                f"coalesce(var_pop(amount_value / {scale}) * sum(amount_n), 0) AS {name}"
            )
            for name, scale in _M2_SCALES.items()
        ),
        F.expr(f"{unique_destinations_sql} AS unique_destinations"),
    ]


def _repartition_by_sender(df: DataFrame, partitions_needed: int) -> DataFrame:
    """Repartition by sender, leaving the partition count to AQE only if all rows fit in one partition."""
    if partitions_needed == 1:
        return df.repartition(CUSTOMER)
    return df.repartition(
        max(partitions_needed, df.sparkSession.sparkContext.defaultParallelism),
        CUSTOMER,
    )


def summarize_customers(
    transactions: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate transactions into one summary per customer and value of ``by``.

    For regular senders, the few raw columns are shuffled once, which moves half the bytes that partial
    aggregates would. Hot keys are aggregated separately to avoid skew: Spark plans their distinct count as a
    partial aggregate per sender and receiver, which distributes each hot key before the final aggregation.

    Large inputs are partitioned by row count. Spark would size partitions by shuffle bytes, capped at the
    session's partition count, so memory per task would grow with the input.
    """

    def aggregate_summaries(df: DataFrame) -> DataFrame:
        aggregates = _summary_aggregates(f"count(DISTINCT {RECEIVER})")
        return _with_summary_inputs(df).groupBy(CUSTOMER, *by).agg(*aggregates, *extra)

    measures = _with_measure_values(transactions)
    hot_keys = HotKeys.find(measures, [CUSTOMER], _ROWS_PER_TASK)
    regular = aggregate_summaries(
        _repartition_by_sender(
            measures.filter(f"NOT {hot_keys.condition}"), hot_keys.partitions_needed
        )
    )
    return (
        regular.union(aggregate_summaries(measures.filter(hot_keys.condition)))
        if hot_keys.salts
        else regular
    )


def summarize_with_first_payments(
    transactions: DataFrame,
    first_payments: DataFrame,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate like ``summarize_customers``, but count rows in ``first_payments`` as ``unique_destinations``.

    The caller decides which receivers are new, so these summaries can be merged with earlier ones.
    Both inputs may be streaming DataFrames.
    """
    payment_flags = first_payments.selectExpr(CUSTOMER, *by, "1 AS first_payment")
    inputs = _with_summary_inputs(_with_measure_values(transactions)).unionByName(
        payment_flags, allowMissingColumns=True
    )
    return inputs.groupBy(CUSTOMER, *by).agg(
        *_summary_aggregates("count(first_payment)"), *extra
    )


def _total(measure: str, prefix: str = "") -> str:
    return f"({prefix}{measure}_coarse + {prefix}{measure}_fine)"


def _mean_sql(measure: str, prefix: str = "") -> str:
    return f"nanvl(try_divide({_total(measure, prefix)}, {prefix}{measure}_n), NULL)"


def _m2_correction_sql(prefix_a: str, prefix_b: str, scale: str) -> str:
    """Build SQL for the M2 correction when merging two summaries with different means (Chan, Golub and LeVeque)."""
    delta = f"({_mean_sql('amount', prefix_a)} / {scale} - {_mean_sql('amount', prefix_b)} / {scale})"
    weight = f"try_divide(double({prefix_a}amount_n) * {prefix_b}amount_n, {prefix_a}amount_n + {prefix_b}amount_n)"
    return f"coalesce({delta} * {delta} * {weight}, 0)"


def _stddev_sql() -> str:
    """Build SQL for the standard deviation of a summary's amounts, rounded using Veltkamp splitting."""
    candidates = []
    for m2_column, scale in _M2_SCALES.items():
        stddev = f"sqrt(try_divide({finite_sql(m2_column)}, amount_n))"
        split_product = f"{stddev} * {2**_UNSTABLE_BITS + 1}"
        candidates.append(f"({split_product} - ({split_product} - {stddev})) * {scale}")
    return f"coalesce({', '.join(candidates)}, 0)"


def summaries_to_features(
    summaries: DataFrame, keys: Sequence[str] = (CUSTOMER,)
) -> DataFrame:
    """Derive the eleven features from summaries. Non-summary columns are passed through unchanged."""
    has_finite_spread = "amount_min < amount_max AND amount_min > double('-inf') AND amount_max < double('inf')"
    derived = {
        "avg_amount": _mean_sql("amount"),
        "max_amount": "amount_max",
        "total_amount": f"IF(amount_n > 0, nanvl({_total('amount')}, NULL), NULL)",
        "std_amount": f"IF({has_finite_spread}, {_stddev_sql()}, 0)",
        "avg_balance_before": _mean_sql("balance"),
        "avg_balance_delta": _mean_sql("outflow"),
        "cashout_ratio": "cashout_count / total_transactions",
    }
    passthrough = [
        name for name in summaries.columns if name not in (*keys, *SUMMARY_COLUMNS)
    ]
    return summaries.selectExpr(
        *keys,
        *(f"{derived.get(name, name)} AS {name}" for name in CUSTOMER_FEATURES),
        *passthrough,
    )


def merge_summaries(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge each summary in ``updates`` with the customer's ``existing`` one, keeping the latter's extra columns.

    ``unique_destinations`` in ``updates`` must count only receivers not already counted in ``existing``.
    """
    sum_exprs = (
        f"new.{name} + coalesce(old.{name}, 0) AS {name}" for name in _ADDITIVE_COLUMNS
    )
    m2_exprs = (
        f"new.{name} + coalesce(old.{name}, 0) + {_m2_correction_sql('new.', 'old.', scale)} AS {name}"
        for name, scale in _M2_SCALES.items()
    )
    return (
        updates.alias("new")
        .join(existing.alias("old"), CUSTOMER, "left")
        .selectExpr(
            CUSTOMER,
            *sum_exprs,
            "least(new.amount_min, old.amount_min) AS amount_min",
            "greatest(new.amount_max, old.amount_max) AS amount_max",
            *m2_exprs,
            "new.unique_destinations + coalesce(old.unique_destinations, 0) AS unique_destinations",
            *(name for name in existing.columns if name not in updates.columns),
        )
    )


def fraud_label() -> Column:
    """Return an aggregate that is 1 if any of a customer's transactions is labelled as fraud, else 0."""
    return F.expr(f"max(int(isFraud <=> 1)) AS {LABEL}")


def customer_profiles(
    transactions: DataFrame,
    min_transactions: int = 1,
    by: Sequence[str] = (),
    labelled: bool = False,
) -> DataFrame:
    """Compute the eleven features for every customer with at least ``min_transactions`` rows.

    Args:
        by: Additional grouping columns, such as a week.
        labelled: Also compute ``is_real_fraud`` in the same pass, which avoids a join later.
    """
    summaries = summarize_customers(
        transactions, by, [fraud_label()] if labelled else []
    )
    if min_transactions > 1:
        summaries = summaries.filter(f"total_transactions >= {min_transactions:d}")
    return summaries_to_features(summaries, (CUSTOMER, *by))


def customer_labels(transactions: DataFrame) -> DataFrame:
    """Compute each customer's fraud label from sent transactions only, ignoring received ones."""
    return filter_with_sender(transactions).groupBy(CUSTOMER).agg(fraud_label())


def fraudulent_customers(transactions: DataFrame) -> DataFrame:
    """Return the distinct IDs of customers whose fraud label is 1."""
    return (
        filter_with_sender(transactions)
        .filter("isFraud = 1")
        .select(CUSTOMER)
        .distinct()
    )


def sender_receiver_pairs(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Select sender, receiver and ``extra_columns`` from transactions with a non-null sender and receiver."""
    return (
        filter_with_sender(transactions)
        .filter(f"{RECEIVER} IS NOT NULL")
        .select(CUSTOMER, RECEIVER, *extra_columns)
    )


def cumulative_daily_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each customer's cumulative profile as of the end of every day on which they sent a transaction.

    Running totals are computed over daily summaries, so a window holds one row per day regardless of volume.
    """
    dated = transactions.select("*", day_no())
    first_payments = (
        sender_receiver_pairs(dated, "day_no")
        .groupBy(CUSTOMER, RECEIVER)
        .agg(F.min("day_no").alias("day_no"))
    )
    daily = summarize_with_first_payments(dated, first_payments, by=["day_no"])
    window_prefix = (
        f"PARTITION BY {CUSTOMER} ORDER BY day_no ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    prior_window = f"OVER ({window_prefix} 1 PRECEDING)"
    cumulative_window = f"OVER ({window_prefix} CURRENT ROW)"
    cumulative = daily.selectExpr(
        "*",
        *(
            f"sum({name}) {prior_window} AS earlier_{name}"
            for name in ("amount_n", "amount_coarse", "amount_fine")
        ),
    ).selectExpr(
        CUSTOMER,
        "day_no",
        *(
            f"sum({name}) {cumulative_window} AS {name}"
            for name in (*_ADDITIVE_COLUMNS, "unique_destinations")
        ),
        f"min(amount_min) {cumulative_window} AS amount_min",
        f"max(amount_max) {cumulative_window} AS amount_max",
        *(
            f"sum({name} + {_m2_correction_sql('', 'earlier_', scale)}) {cumulative_window} AS {name}"
            for name, scale in _M2_SCALES.items()
        ),
    )
    return summaries_to_features(cumulative, (CUSTOMER, "day_no"))


def to_single_precision(transactions: DataFrame) -> DataFrame:
    """Round monetary columns to the nearest 32-bit float. Later arithmetic stays in double precision."""
    return transactions.withColumns(
        {name: F.expr(f"double(float({name}))") for name in MONEY_COLUMNS}
    )


def single_precision_profiles(transactions: DataFrame) -> DataFrame:
    """Compute profiles from monetary values rounded to 32-bit floats, and count the amounts whose cents changed."""
    rounded = to_single_precision(
        transactions.withColumn("exact_amount", finite_or_null("amount"))
    )
    n_changed = F.expr(
        f"count_if(abs(amount - exact_amount) > {_CENT_CHANGE_THRESHOLD}) AS n_changed_amounts"
    )
    return summaries_to_features(summarize_customers(rounded, extra=[n_changed]))


def active_customers(transactions: DataFrame, min_transactions: int) -> DataFrame:
    """Return customers with at least ``min_transactions`` rows, with the row count as ``sender_transactions``."""
    counts = (
        filter_with_sender(transactions)
        .groupBy(CUSTOMER)
        .agg(F.count("*").alias("sender_transactions"))
    )
    return counts.filter(F.col("sender_transactions") >= min_transactions)


def eligible_transactions(transactions: DataFrame, min_transactions: int) -> DataFrame:
    """Return the transactions of active customers, each with its sender's transaction count."""
    active = materialize_if_small(active_customers(transactions, min_transactions))
    joined = lookup_join(
        filter_with_sender(transactions), active, [CUSTOMER], spread_by="row_no"
    )
    return joined.select(*transactions.columns, "sender_transactions")


def receiver_profiles(transactions: DataFrame) -> DataFrame:
    """Compute six features for every receiving account, ignoring non-finite monetary values."""
    return (
        transactions.filter(f"{RECEIVER} IS NOT NULL")
        .groupBy(RECEIVER)
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_distinct(CUSTOMER).alias("unique_senders"),
            F.expr("count_if(type = 'TRANSFER') AS transfer_count"),
            F.sum(finite_or_null("amount")).alias("total_amount"),
            F.max(finite_or_null("amount")).alias("max_amount"),
            F.expr(
                f"avg({finite_sql('newbalanceDest')} - {finite_sql('oldbalanceDest')}) AS avg_balance_gain"
            ),
        )
    )
