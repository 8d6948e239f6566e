"""Persistent table of investigators' verdicts."""

from pyspark.sql import DataFrame

from riskgrove.operators.verdicts import (
    current_verdicts,
    latest_verdicts,
    find_invalid_reviews,
)
from riskgrove.schema import CUSTOMER
from riskgrove.sources.store import WRITTEN_IN, Store


class VerdictTable:
    """The current verdict per customer, built from reviews that may be duplicated or arrive out of order."""

    def __init__(self, store: Store):
        self.store = store

    def merge(self, reviews: DataFrame) -> None:
        """Upsert verdicts from reviews not seen in an earlier delivery, and quarantine the invalid reviews."""
        seen_ids = self.store.appended("reviews", reviews.select("review_id").schema)
        with self.store.publish("reviews") as version:
            new_reviews = version.append(
                "reviews", reviews.distinct().join(seen_ids, "review_id", "left_anti")
            )
            version.append("unusable", find_invalid_reviews(new_reviews))
            incoming = current_verdicts(new_reviews)
            existing = self.store.upserted(
                "verdicts", [CUSTOMER], incoming.schema
            ).drop(WRITTEN_IN)
            candidates = incoming.unionByName(
                existing.join(incoming, CUSTOMER, "left_semi")
            )
            version.upsert("verdicts", latest_verdicts(candidates), [CUSTOMER])

    def read(self) -> DataFrame:
        """Return one row per customer with a valid review."""
        return self.store.upserted("verdicts", [CUSTOMER]).select(
            CUSTOMER, "review_id", "verdict", "note", "n_reviews"
        )

    def unusable(self) -> DataFrame:
        """Return the quarantined reviews."""
        return self.store.appended("unusable")
