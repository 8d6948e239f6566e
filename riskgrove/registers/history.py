"""Persistent transaction history, partitioned by day.

A merge fully rewrites the partitions that receive new rows, in evenly sized files, and publishes them atomically.
Other partitions are neither read nor written, and an interrupted merge leaves the history unchanged.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.functions.steps import day_no
from riskgrove.schema import CUSTOMER, FEED_COLUMNS, FEED_SCHEMA, TRANSACTION_COLUMNS
from riskgrove.sources.store import Store, Version
from riskgrove.workspace import local_table, materialize, with_group_values

_COLUMNS = {
    "source": "string",
    "source_id": "bigint",
    "day_no": "int",
    **TRANSACTION_COLUMNS,
}
_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
_CALENDAR = "calendar.json"
_SET_ASIDE_DIR = "set_aside"


class _DayPartition(NamedTuple):
    written_in: int
    n_rows: int


class DailyHistory:
    """Transactions keyed by ``source`` (HISTORY or FEED) and ``source_id``, partitioned by ``day_no``.

    A partition has at most ``ceil(n_rows / rows_per_file)`` files, regardless of how many merges added to it.
    Only per-day row counts are collected to the driver.
    """

    def __init__(self, store: Store, rows_per_file: int = 4_000_000):
        self.store = store
        self.rows_per_file = rows_per_file

    def start_from(self, history: DataFrame) -> None:
        """Initialise the table with all history rows, keyed by ``row_no``. No-op if already initialised."""
        if not self.store.count():
            rows = _to_storage_schema(history, "HISTORY", "row_no")
            self._publish(
                rows,
                _rows_per_day(rows),
                local_table(self.store.spark, [], FEED_SCHEMA),
            )

    def merge(self, messages: DataFrame) -> None:
        """Insert each message with a new ``txn_id`` into the day partition for its step, however late it arrives.

        Messages with a null step or sender are deduplicated and quarantined. If nothing is new, no version is
        published. Raises ``FileNotFoundError`` if the table has not been initialised.
        """
        if not self.store.count():
            raise FileNotFoundError(f"No history has been stored in {self.store.root}")
        deduplicated = materialize(
            messages.select(*FEED_COLUMNS).dropDuplicates(["txn_id"]), "messages"
        )
        is_valid = F.isnotnull("step") & F.isnotnull(CUSTOMER)
        valid_rows = _to_storage_schema(deduplicated.filter(is_valid), "FEED", "txn_id")
        # A redelivered message is an exact duplicate, so the original can only be in the same day partition.
        existing_rows = self.read(_rows_per_day(valid_rows)).filter("source = 'FEED'")
        new_rows = materialize(
            valid_rows.join(existing_rows, "source_id", "left_anti"), "transactions"
        )
        invalid_rows = deduplicated.filter(~is_valid).join(
            self.set_aside(), "txn_id", "left_anti"
        )
        if (new_counts := _rows_per_day(new_rows)) or not invalid_rows.isEmpty():
            self._publish(new_rows, new_counts, invalid_rows)

    def read(self, days: Iterable[int] | None = None) -> DataFrame:
        """Read the full history, or scan only the partitions for the given days."""
        paths_by_day = self.folders()
        selected_days = (
            paths_by_day.keys() if days is None else paths_by_day.keys() & set(days)
        )
        return self.store.read(
            [paths_by_day[day] for day in sorted(selected_days)], _SCHEMA
        )

    def set_aside(self) -> DataFrame:
        """Read the quarantined messages that could not be merged."""
        return self.store.appended(_SET_ASIDE_DIR, FEED_SCHEMA)

    def folders(self) -> dict[int, str]:
        """Return each day's current partition path. Other ``days/day=*`` paths are superseded and may be expired."""
        manifest = self._calendar()
        return {
            day: Version(self.store, manifest[day].written_in).path(f"days/day={day}")
            for day in manifest
        }

    def _calendar(self) -> dict[int, _DayPartition]:
        entries = self.store.latest().read_json(_CALENDAR) if self.store.count() else {}
        return {int(day): _DayPartition(*entry) for day, entry in entries.items()}

    def _publish(
        self, new_rows: DataFrame, new_counts: dict[int, int], invalid_rows: DataFrame
    ) -> None:
        manifest = self._calendar()
        total_counts = {
            day: n_new + (manifest[day].n_rows if day in manifest else 0)
            for day, n_new in new_counts.items()
        }
        n_files = {
            day: [math.ceil(n_rows / self.rows_per_file)]
            for day, n_rows in total_counts.items()
        }
        rows = with_group_values(
            self.read(new_counts).unionByName(new_rows),
            "day_no",
            n_files,
            "n_files int",
        )
        repartitioned = rows.repartition(
            "day_no", F.pmod(F.xxhash64("source_id"), "n_files")
        )
        with self.store.publish("days") as version:
            repartitioned.selectExpr(*_COLUMNS, "day_no AS day").write.partitionBy(
                "day"
            ).parquet(version.path("days"))
            version.append(_SET_ASIDE_DIR, invalid_rows)
            rewritten_partitions = {
                day: _DayPartition(version.number, n_rows)
                for day, n_rows in total_counts.items()
            }
            version.write_json(_CALENDAR, manifest | rewritten_partitions)


def _to_storage_schema(df: DataFrame, source: str, id_column: str) -> DataFrame:
    """Cast rows to the storage schema, filling columns missing from the source with null."""
    columns = (
        (F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in TRANSACTION_COLUMNS.items()
    )
    source_id = F.col(id_column).cast("bigint").alias("source_id")
    return df.select(F.lit(source).alias("source"), source_id, day_no(), *columns)


def _rows_per_day(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("day_no").count().collect())
