"""Append-only audit log of screening runs."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.sources.store import Store
from riskgrove.workspace import as_struct, local_table

# Metrics recorded for a completed run, in pipeline stage order.
RUN_METRICS = {
    "n_files_loaded": "bigint",
    "n_files_refused": "bigint",
    "n_rows": "bigint",
    "fraud_rate": "double",
    "n_customers": "bigint",
    "n_nan": "bigint",
    "n_inf": "bigint",
    "n_features": "int",
    "cell_mean": "double",
    "cell_std": "double",
    "n_normal": "bigint",
    "n_alerts": "bigint",
    "alert_rate": "double",
    "n_high": "bigint",
    "n_medium": "bigint",
    "n_low": "bigint",
    "n_true_positives": "bigint",
    "precision": "double",
}
_ENTRY_COLUMNS = {
    "entry_no": "bigint",
    "logged_at": "timestamp",
    "status": "string",
    "cause": "string",
    **RUN_METRICS,
    "run_path": "string",
    "alerts_path": "string",
    "full_results_path": "string",
}
_ENTRY_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _ENTRY_COLUMNS.items())
_REJECTED_FILE_SCHEMA = (
    "entry_no bigint, file_id bigint, file_name string, status string, cause string"
)


class RunLog:
    """Audit log with one entry per run (DONE or FAILED) and one row per rejected file."""

    def __init__(self, store: Store):
        self.store = store

    def add(
        self, run_details: Mapping[str, object], refused: DataFrame | None
    ) -> DataFrame:
        """Append an entry with the current timestamp and return the stored row.

        Args:
            run_details: The entry's values by column name. Omitted columns are null.
            refused: Validation results for the rejected files, or None if the run ended before validation.
        """
        spark = self.store.spark
        refused = (
            local_table(spark, [], _REJECTED_FILE_SCHEMA)
            if refused is None
            else refused
        )
        with self.store.publish("entry") as version:
            with_entry_no = refused.withColumn(
                "entry_no", F.lit(version.number).cast("bigint")
            )
            version.append(
                "refused_files",
                with_entry_no.select(*as_struct(_REJECTED_FILE_SCHEMA).names),
            )
            entry = {
                **run_details,
                "entry_no": version.number,
                "logged_at": datetime.now(timezone.utc),
            }
            return version.append(
                "runs",
                local_table(
                    spark, [[entry.get(name) for name in _ENTRY_COLUMNS]], _ENTRY_SCHEMA
                ),
            )

    def runs(self) -> DataFrame:
        """Return all log entries."""
        return self.store.appended("runs", _ENTRY_SCHEMA)

    def refused_files(self) -> DataFrame:
        """Return each rejected file with its rejection reason and the ``entry_no`` of its run."""
        return self.store.appended("refused_files", _REJECTED_FILE_SCHEMA)
