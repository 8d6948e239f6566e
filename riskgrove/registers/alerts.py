"""Persistent alert register."""

from pyspark.sql import DataFrame

from riskgrove.schema import CUSTOMER
from riskgrove.session import changed_settings
from riskgrove.sources.store import WRITTEN_IN, Store, Version

_SCHEMA = f"{CUSTOMER} string, status string, previous_level string, current_level string, current_risk_score double"
_STATUS_SQL = """CASE
    WHEN is_anomaly IS DISTINCT FROM 1 THEN 'DROPPED'
    WHEN coalesce(previous_level, 'NORMAL') = 'NORMAL' THEN 'NEW'
    WHEN previous_level != risk_level THEN 'REGRADED'
    ELSE 'UNCHANGED'
END"""
_ENTRY_EXPRESSIONS = (
    CUSTOMER,
    f"{_STATUS_SQL} AS status",
    "previous_level",
    "risk_level AS current_level",
    "current_risk_score",
)
_LEVELS_SCHEMA = f"{CUSTOMER} string, risk_level string"
# A task writing to fewer partitions than this keeps one writer open for each and skips the sort by partition column.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def _store_levels(customers: DataFrame, version: Version) -> DataFrame:
    """Write every customer's risk level for the next run, and return those who are flagged or already registered.

    This small subset has its own partition, so reading it back avoids a second scan of all customers.
    """
    levels = customers.selectExpr(
        "*", "(is_anomaly = 1 OR is_registered) IS TRUE AS is_listed"
    ).selectExpr(
        CUSTOMER,
        "risk_level",
        "is_anomaly",
        "IF(is_listed, risk_score, NULL) AS current_risk_score",
        "is_listed",
    )
    with changed_settings(levels.sparkSession, _UNSORTED_WRITE_SETTINGS):
        levels.write.partitionBy("is_listed").parquet(version.path("levels"))
    return version.read("levels", levels.schema).filter("is_listed")


class AlertRegister:
    """Table of every customer ever flagged, with their status change in the latest run. Rows are never deleted."""

    def __init__(self, store: Store):
        self.store = store

    def merge(self, graded: DataFrame, run_label: str) -> None:
        """Upsert the results of a run that graded all customers. No-op if it is the most recently merged run."""
        latest = self.store.versions()[-1:]
        if latest and latest[0].label == run_label:
            return
        previous_levels = self.store.read(
            [version.path("levels") for version in latest], _LEVELS_SCHEMA
        )
        registered = self.read().selectExpr(CUSTOMER, "true AS is_registered")
        with self.store.publish(run_label) as version:
            listed = _store_levels(graded.join(registered, CUSTOMER, "full"), version)
            entries = listed.join(
                previous_levels.selectExpr(CUSTOMER, "risk_level AS previous_level"),
                CUSTOMER,
                "left",
            )
            version.upsert(
                "register", entries.selectExpr(*_ENTRY_EXPRESSIONS), [CUSTOMER]
            )

    def read(self) -> DataFrame:
        """Read the register as of the latest run."""
        return self.store.upserted("register", [CUSTOMER], _SCHEMA).drop(WRITTEN_IN)
