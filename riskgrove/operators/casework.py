"""Outputs for case investigation: evidence, alert explanations, review queues and audit samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgrove.config import DEFAULTS
from riskgrove.functions import sql
from riskgrove.functions.numbers import is_finite
from riskgrove.operators.grading import filter_alerts
from riskgrove.operators.joins import materialize_if_small, filter_by_keys
from riskgrove.operators.model import Detector
from riskgrove.operators.ordering import top_per_group
from riskgrove.operators.profiles import filter_with_sender
from riskgrove.schema import CUSTOMER, RECEIVER


def get_largest_transactions(
    transactions: DataFrame, graded: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` transactions with the largest finite amounts sent by each alerted customer.

    The top rows are selected before the join, so a high-volume sender contributes only ``k`` rows to it.
    """
    columns = ("row_no", "step", "type", "amount", RECEIVER)
    alerts = materialize_if_small(filter_alerts(graded).select(CUSTOMER, "risk_level"))
    valid_transactions = (
        filter_with_sender(transactions)
        .filter(is_finite("amount"))
        .select(CUSTOMER, *columns)
    )
    candidates = filter_by_keys(valid_transactions, alerts, [CUSTOMER])
    largest = top_per_group(
        candidates, [CUSTOMER], [F.desc("amount"), "row_no"], k, "evidence_rank"
    )
    return largest.join(alerts, CUSTOMER).select(
        CUSTOMER, "evidence_rank", "risk_level", *columns
    )


def explain_alerts(
    graded: DataFrame, detector: Detector, key: str = CUSTOMER
) -> DataFrame:
    """Compute each feature's exact Shapley contribution to each alert's mean path length; negative is more suspicious."""
    feature_names = sql.text_array(detector.scaler.features)
    return (
        filter_alerts(graded)
        .select(key, detector.forest.explain(detector.scaler.vector()).alias("shapley"))
        .selectExpr("*", f"posexplode({feature_names}) AS (place, feature)")
        .selectExpr(
            key,
            "feature",
            "shapley.contributions[place] AS contribution",
            "shapley.base_path_length",
        )
    )


def build_daily_queue(
    cumulative_profiles: DataFrame, detector: Detector, capacity: int = 50
) -> DataFrame:
    """Return each day's ``capacity`` highest-risk active customers, with how often each was queued before."""
    scored = cumulative_profiles.select(
        "day_no", CUSTOMER, detector.score().alias("score")
    )
    queue = top_per_group(
        scored, ["day_no"], [F.desc("score"), CUSTOMER], capacity, "queue_rank"
    )
    prior_days_window = (
        Window.partitionBy(CUSTOMER)
        .orderBy("day_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    times_queued = F.count("*").over(prior_days_window).alias("times_queued_before")
    return queue.select("day_no", "queue_rank", CUSTOMER, "score", times_queued)


def sample_for_audit(
    graded: DataFrame, per_level: int = 50, random_state: int = DEFAULTS.random_state
) -> DataFrame:
    """Draw a reproducible uniform sample per risk level; ``weight`` is the number of customers each row represents."""
    sample_hash = f"xxhash64('audit', {sql.number(random_state)}, {CUSTOMER})"
    hashed_customers = graded.selectExpr(
        "risk_level", CUSTOMER, "risk_score", f"{sample_hash} AS lot"
    )
    # Safe to broadcast: there are only four risk levels.
    level_sizes = graded.groupBy("risk_level").agg(F.count("*").alias("level_size"))
    return (
        top_per_group(
            hashed_customers, ["risk_level"], ["lot", CUSTOMER], per_level, "draw_no"
        )
        .join(F.broadcast(level_sizes), "risk_level")
        .select("risk_level", "draw_no", CUSTOMER, "risk_score", "level_size")
        .withColumn("weight", F.expr(f"level_size / least(level_size, {per_level:d})"))
    )
