"""Streaming aggregations over the live feed. Messages are deduplicated, and late data is counted by event time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskgrove.functions.numbers import finite_or_null, sum_finite
from riskgrove.operators.model import RiskModel
from riskgrove.operators.profiles import (
    PROFILE_INPUTS,
    summaries_to_features,
    sender_receiver_pairs,
    summarize_with_first_payments,
)
from riskgrove.schema import CUSTOMER, RECEIVER
from riskgrove.sources.store import WRITTEN_IN, Store, Version
from riskgrove.streaming.runner import (
    deduplicate_messages,
    deduplicate_skewed_stream,
    start,
)

_HOURLY_KEYS = ("step", "type")
_SUMMARY_INPUTS = [name for name in PROFILE_INPUTS if name != RECEIVER]


def _running_profiles(
    transactions: DataFrame, pairs: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Build running customer profiles from a transaction stream and its stream of sender-receiver ``pairs``.

    The state has one row per sender-receiver pair and one per customer. Both are fixed-size rows, so
    the exact distinct count of destinations does not need a list of a high-volume sender's receivers.
    """
    return summaries_to_features(
        summarize_with_first_payments(
            transactions, deduplicate_skewed_stream(pairs), extra=extra_aggs
        )
    )


def track_profiles(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the profiles of the customers in each batch."""
    profiles = _running_profiles(
        deduplicate_messages(feed.select("txn_id", *_SUMMARY_INPUTS)),
        sender_receiver_pairs(feed),
    )
    return start(
        profiles,
        store,
        lambda batch_df, version: version.upsert("profiles", batch_df, [CUSTOMER]),
        "update",
        every,
    )


def read_tracked_profiles(store: Store) -> DataFrame:
    """Read the table maintained by ``track_profiles``."""
    return store.upserted("profiles", [CUSTOMER]).drop(WRITTEN_IN)


def track_risk(
    feed: DataFrame,
    history: DataFrame,
    model: RiskModel,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Score each batch's customers on all their transactions with a fixed ``model`` and upsert the results.

    Args:
        history: A stream of historical transactions. It bootstraps the state once and is not reread by later batches.
    """
    messages = deduplicate_messages(feed.select("txn_id", *_SUMMARY_INPUTS))
    transactions = messages.unionByName(
        history.select(*_SUMMARY_INPUTS), allowMissingColumns=True
    )
    pairs = sender_receiver_pairs(feed).union(sender_receiver_pairs(history))
    profiles = _running_profiles(
        transactions, pairs, F.count("txn_id").alias("n_messages")
    )

    def write_batch(batch_df: DataFrame, version: Version) -> None:
        scored_df = model.grade(batch_df.filter("n_messages > 0"))
        risk_df = scored_df.select(
            CUSTOMER, "total_transactions", "risk_score", "is_anomaly", "risk_level"
        )
        version.upsert("risk", risk_df, [CUSTOMER])

    return start(profiles, store, write_batch, "update", every)


def read_tracked_risk(store: Store) -> DataFrame:
    """Read the latest risk record for each customer."""
    return store.upserted("risk", [CUSTOMER]).drop(WRITTEN_IN)


def track_volume(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert volume and source-flagged counts by hour and type. A late message updates its event-time hour."""
    transactions = deduplicate_messages(
        feed.filter("step IS NOT NULL").select(
            "txn_id", *_HOURLY_KEYS, "amount", "isFlaggedFraud"
        )
    )
    hourly_df = transactions.groupBy(
        "step", F.expr("coalesce(type, 'UNKNOWN') AS type")
    ).agg(
        F.count("*").alias("n_transactions"),
        F.expr("count_if(isFlaggedFraud = 1) AS n_flagged"),
        sum_finite("amount").alias("total_amount"),
        F.max(finite_or_null("amount")).alias("max_amount"),
    )
    return start(
        hourly_df,
        store,
        lambda batch_df, version: version.upsert("hours", batch_df, _HOURLY_KEYS),
        "update",
        every,
    )


def read_tracked_volume(store: Store) -> DataFrame:
    """Read the table maintained by ``track_volume``."""
    return store.upserted("hours", _HOURLY_KEYS).drop(WRITTEN_IN)
