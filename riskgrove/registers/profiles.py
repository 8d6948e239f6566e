"""Persistent customer profile table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.operators import profiles
from riskgrove.operators.joins import filter_by_keys
from riskgrove.schema import CUSTOMER, CUSTOMER_FEATURES
from riskgrove.sources.store import WRITTEN_IN, Store, Version
from riskgrove.workspace import local_table, materialize

_MERGED_IDS_SCHEMA = "txn_id bigint"


class ProfileTable:
    """Customer profiles initialised from the history and updated incrementally from messages, without rereading either.

    Alongside each customer's summary, it stores the ID of every merged message and the distinct
    sender-receiver pairs, which are needed for an exact distinct count of destinations.
    """

    def __init__(self, store: Store):
        self.store = store

    def start_from(self, history: DataFrame) -> None:
        """Initialise the table with profiles built from the history. No-op if already initialised."""
        if not self.store.count():
            with self.store.publish("history") as version:
                version.append(
                    "merged", local_table(self.store.spark, [], _MERGED_IDS_SCHEMA)
                )
                pairs = version.append(
                    "pairs", profiles.sender_receiver_pairs(history).distinct()
                )
                summaries = profiles.summarize_with_first_payments(history, pairs)
                version.upsert(
                    "summaries",
                    summaries.withColumn("in_history", F.lit(True)),
                    [CUSTOMER],
                )

    def merge(self, messages: DataFrame) -> None:
        """Merge messages whose ``txn_id`` has not been merged before. If there are none, no version is published."""
        merged_ids = self.store.appended("merged", _MERGED_IDS_SCHEMA)
        new_messages = materialize(
            messages.join(merged_ids, "txn_id", "left_anti").dropDuplicates(["txn_id"]),
            "messages",
        )
        if not new_messages.isEmpty():
            pairs = profiles.sender_receiver_pairs(new_messages)
            existing_pairs = filter_by_keys(
                self.store.appended("pairs", pairs.schema),
                pairs,
                pairs.columns,
                if_cheaper=True,
            )
            summaries = self.store.upserted("summaries", [CUSTOMER]).drop(WRITTEN_IN)
            existing_summaries = filter_by_keys(
                summaries, new_messages, [CUSTOMER], if_cheaper=True
            )
            with self.store.publish("messages") as version:
                version.append("merged", new_messages.select("txn_id"))
                new_pairs = version.append(
                    "pairs",
                    pairs.distinct().join(existing_pairs, pairs.columns, "left_anti"),
                )
                summary_deltas = profiles.summarize_with_first_payments(
                    new_messages, new_pairs
                )
                version.upsert(
                    "summaries",
                    profiles.merge_summaries(summary_deltas, existing_summaries),
                    [CUSTOMER],
                )

    def of_history(self) -> DataFrame:
        """Read the initial profiles, before any merge."""
        return profiles.summaries_to_features(
            Version(self.store, 0).read("summaries")
        ).select(CUSTOMER, *CUSTOMER_FEATURES)

    def read(self) -> DataFrame:
        """Read the current profiles with their ``merge_action``: INSERTED, UPDATED or UNCHANGED since initialisation."""
        action_expr = f"IF(in_history, IF({WRITTEN_IN} > 0, 'UPDATED', 'UNCHANGED'), 'INSERTED') AS merge_action"
        summaries = self.store.upserted("summaries", [CUSTOMER])
        return profiles.summaries_to_features(summaries).selectExpr(
            CUSTOMER, action_expr, *CUSTOMER_FEATURES
        )
