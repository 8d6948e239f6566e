"""Rule-based detection of known money laundering patterns, to help explain the anomalies flagged by the forest."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgrove.functions.numbers import sum_finite, is_positive, share
from riskgrove.functions.steps import STEPS_PER_DAY, period_no
from riskgrove.operators.joins import lookup_join
from riskgrove.operators.profiles import filter_with_sender
from riskgrove.schema import CUSTOMER, RECEIVER

REPORTING_LIMIT = 10_000
_INTER_ACCOUNT_TRANSFER_FILTER = f"type = 'TRANSFER' AND {CUSTOMER} != {RECEIVER}"
_CASHOUT_RATIO = "count_if(type = 'CASH_OUT') / count(*)"
_N_DESTINATIONS = (
    f"count(DISTINCT IF({_INTER_ACCOUNT_TRANSFER_FILTER}, {RECEIVER}, NULL))"
)


def transfers_between_accounts(transactions: DataFrame) -> DataFrame:
    """Return transfers whose sender and receiver are non-null and different."""
    return transactions.filter(_INTER_ACCOUNT_TRANSFER_FILTER)


def small_transactions(
    transactions: DataFrame, limit: float = REPORTING_LIMIT
) -> DataFrame:
    """Return transactions with a sender, a step and a positive amount below the reporting limit."""
    return filter_with_sender(transactions).filter(
        f"step IS NOT NULL AND amount > 0 AND amount < {limit}"
    )


def hourly_totals(transactions: DataFrame) -> DataFrame:
    """Count and sum transactions per customer and step, leaving at most one row per customer per hour."""
    return transactions.groupBy(CUSTOMER, "step").agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount")
    )


def detect_smurfing(
    transactions: DataFrame,
    limit: float = REPORTING_LIMIT,
    hours: int = STEPS_PER_DAY,
    min_count: int = 5,
) -> DataFrame:
    """Find customers with at least ``min_count`` small transactions in ``hours`` steps, and their earliest peak."""
    trailing_window = (
        Window.partitionBy(CUSTOMER)
        .orderBy(F.col("step").cast("bigint"))
        .rangeBetween(1 - hours, 0)
    )
    window_stats = F.struct(
        F.sum("n").over(trailing_window).alias("peak_count"),
        F.expr("-bigint(step) AS earliness"),
        F.col("step").alias("peak_end_step"),
        F.sum("amount").over(trailing_window).alias("peak_amount"),
    )
    return (
        hourly_totals(small_transactions(transactions, limit))
        .withColumn("window", window_stats)
        .groupBy(CUSTOMER)
        .agg(F.max("window").alias("peak"), F.sum("n").alias("n_small"))
        .filter(F.col("peak.peak_count") >= min_count)
        .select(
            CUSTOMER,
            "peak.peak_end_step",
            "peak.peak_count",
            "peak.peak_amount",
            "n_small",
        )
    )


def has_high_fan_out(min_destinations: int = 10) -> Column:
    """Return an aggregate that is true if a customer transfers to at least ``min_destinations`` other accounts."""
    return F.expr(_N_DESTINATIONS) >= min_destinations


def has_high_cashout_ratio(
    min_transactions: int = 3, above_ratio: float = 0.8
) -> Column:
    """Return an aggregate that is true for at least ``min_transactions`` rows with a cash-out ratio over ``above_ratio``."""
    return (F.count("*") >= min_transactions) & (F.expr(_CASHOUT_RATIO) > above_ratio)


def fan_out(transactions: DataFrame, **thresholds: int) -> DataFrame:
    """Return transfer metrics for customers that match ``has_high_fan_out`` with the given ``thresholds``."""
    return (
        transfers_between_accounts(transactions)
        .groupBy(CUSTOMER)
        .agg(
            F.expr(_N_DESTINATIONS).alias("n_destinations"),
            F.count("*").alias("n_transfers"),
            sum_finite("amount").alias("total_amount"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
            has_high_fan_out(**thresholds).alias("holds"),
        )
        .filter("holds")
        .drop("holds")
    )


def find_high_cashout_customers(
    transactions: DataFrame, **thresholds: float
) -> DataFrame:
    """Return cash-out metrics for customers that match ``has_high_cashout_ratio`` with the given ``thresholds``."""
    return (
        filter_with_sender(transactions)
        .groupBy(CUSTOMER)
        .agg(
            F.expr("count(*) AS total_transactions"),
            F.expr("count_if(type = 'CASH_OUT') AS cashout_count"),
            F.expr(f"{_CASHOUT_RATIO} AS cashout_ratio"),
            sum_finite("IF(type = 'CASH_OUT', amount, NULL)").alias("cashout_amount"),
            F.expr(
                f"count(DISTINCT IF(type = 'CASH_OUT', {RECEIVER}, NULL)) AS n_agents"
            ),
            has_high_cashout_ratio(**thresholds).alias("holds"),
        )
        .filter("holds")
        .drop("holds")
    )


def cashouts_after_transfers(
    transactions: DataFrame, max_hours: int = STEPS_PER_DAY
) -> DataFrame:
    """As-of join each cash-out to the latest transfer that its account received at most ``max_hours`` earlier.

    Transfers are deduplicated to the last one per account and step, each valid until the next one at most.
    These intervals don't overlap and the join keys are account and period, so a cash-out is compared
    with a few dozen rows at most and matches no more than one.
    """
    period_hours = max_hours + 1
    transfer_intervals = (
        transfers_between_accounts(transactions)
        .groupBy(F.col(RECEIVER).alias("account"), F.col("step").alias("since"))
        .agg(F.max(F.struct("row_no", CUSTOMER, "amount")).alias("transfer"))
        .withColumn(
            "next", F.lead("since").over(Window.partitionBy("account").orderBy("since"))
        )
        .selectExpr(
            "account",
            "transfer",
            "since",
            f"least(bigint(since) + {max_hours:d}, next - 1) AS until",
        )
        .withColumn(
            "period",
            F.explode(
                F.sequence(
                    period_no(period_hours, "since"), period_no(period_hours, "until")
                )
            ),
        )
    )
    cashouts = (
        filter_with_sender(transactions)
        .filter("type = 'CASH_OUT'")
        .select(
            "row_no",
            F.col(CUSTOMER).alias("account"),
            "step",
            "amount",
            period_no(period_hours).alias("period"),
        )
    )
    return (
        lookup_join(
            cashouts, transfer_intervals, ["account", "period"], spread_by="row_no"
        )
        .filter("step BETWEEN since AND until")
        .select(
            F.col("row_no").alias("cashout_row_no"),
            F.col("transfer.row_no").alias("transfer_row_no"),
            "account",
            F.col(f"transfer.{CUSTOMER}").alias("source_account"),
            F.expr("step - since AS hours_held"),
            F.when(
                is_positive("amount", "transfer.amount"),
                share("amount", "transfer.amount"),
            ).alias("cashed_share"),
        )
    )
