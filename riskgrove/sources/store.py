"""Versioned storage with atomic overwrites, appends and upserts.

Every write goes to the next numbered directory, a *version*, which may contain several tables. It is
committed only once a marker with its number exists under ``_published``. An interrupted job therefore
leaves the store unchanged, and a rerun can tell from the version's label that its work is already
done. Superseded versions are retained as the audit trail. A store supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskgrove.sources.filesystem import SharedPath
from riskgrove.workspace import Schema, as_struct, local_table, scratch_path

# Column of an upserted table that records the number of the version that last wrote the row.
WRITTEN_IN = "written_in"
# Tiered compaction: every 16th version also compacts the last 16, every 256th the last 256, and so on.
# Reading a million versions thus opens at most 75 directories, and no row is written more than five times.
GATHER_EVERY = 16

_SOURCE_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class Version:
    """A single version of a store, backed by one directory."""

    store: "Store"
    number: int
    opened_as: str | None = field(default=None, compare=False)

    @property
    def folder(self) -> str:
        """The path of this version's directory."""
        return f"{self.store.root}/v{self.number:08d}"

    @property
    def label(self) -> str:
        """The label this version is published under."""
        return self.opened_as or self.store.marker(self.number).read_text()

    @property
    def span(self) -> int:
        """The number of versions, up to and including this one, whose appended and upserted rows it contains."""
        span = 1
        while (self.number + 1) % (span * GATHER_EVERY) == 0:
            span *= GATHER_EVERY
        return span

    def path(self, name: str) -> str:
        """Return the path of a table or file in this version."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether this version contains the named table or file."""
        return SharedPath(self.store.spark, self.path(name)).exists()

    def write_json(self, name: str, record: dict) -> None:
        """Write a small record, such as run metrics, as a single JSON file."""
        SharedPath(self.store.spark, self.path(name)).write_text(
            json.dumps(record, indent=1)
        )

    def read_json(self, name: str) -> dict:
        """Read a record written by ``write_json``."""
        return json.loads(SharedPath(self.store.spark, self.path(name)).read_text())

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table in this version and return the stored rows."""
        df.write.parquet(self.path(table))
        return self.read(table, df.schema)

    def read(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read the rows written by this version. Passing ``schema`` avoids a schema inference job."""
        return self.store.read([self.path(table)], schema)

    def append(
        self,
        table: str,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append rows to ``table`` and return them. Must be called for every version of the store."""
        written = self.write(table, df)
        if self.span > 1:
            previous_paths = self.store.paths(
                table, self.number + 1 - self.span, self.number
            )
            combined = self.store.read([*previous_paths, self.path(table)], df.schema)
            self.write(
                f"{table}.gathered", compact_fn(combined) if compact_fn else combined
            )
        return written

    def upsert(self, table: str, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert rows into ``table`` by ``keys`` and return them. Must be called for every version of the store."""
        rows = changes.withColumn(WRITTEN_IN, F.lit(self.number).cast("bigint"))
        return self.append(table, rows, lambda df: _get_latest_records(df, keys)).drop(
            WRITTEN_IN
        )

    def deliver(self, name: str) -> str:
        """Move a directory of this published version to the stable path ``<root>/<name>`` and return that path.

        The previous output at that path is moved back to its source version.
        """
        spark = self.store.spark
        target_path = f"{self.store.root}/{name}"
        SharedPath(spark, self.path(f"{name}/{_SOURCE_VERSION_COLUMN}")).write_text(
            str(self.number)
        )
        if SharedPath(spark, target_path).exists():
            if not (
                version_file := SharedPath(
                    spark, f"{target_path}/{_SOURCE_VERSION_COLUMN}"
                )
            ).exists():
                raise FileExistsError(
                    f"{target_path} is in the way; the new output stays in {self.path(name)}"
                )
            SharedPath(spark, target_path).move_to(
                Version(self.store, int(version_file.read_text())).path(name)
            )
        SharedPath(spark, self.path(name)).move_to(target_path)
        return target_path


class Store:
    """A directory of published versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._n_known = 0

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, purpose: str) -> "Store":
        """Return the store at ``root``, or a new one in the scratch directory if no root is given."""
        return cls(spark, root or scratch_path(spark, purpose))

    def child(self, name: str) -> "Store":
        """Return a separate store in a subdirectory."""
        return Store(self.spark, f"{self.root}/{name}")

    def marker(self, number: int) -> SharedPath:
        """Return the path of a version's commit marker, which contains its label."""
        return SharedPath(self.spark, f"{self.root}/_published/{number:08d}")

    def count(self) -> int:
        """Count the published versions. Their numbers are contiguous, so exponential search avoids a listing."""
        while self.marker(self._n_known).exists():
            step = 1
            while self.marker(self._n_known + 2 * step - 1).exists():
                step *= 2
            self._n_known += step
        return self._n_known

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        return [Version(self, number) for number in range(self.count())]

    def latest(self) -> Version:
        """Return the latest published version, or raise ``FileNotFoundError`` if there is none."""
        if not (count := self.count()):
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return Version(self, count - 1)

    def find(self, label: str) -> Version | None:
        """Return the latest version published under ``label``, if any."""
        return next(
            (
                version
                for version in reversed(self.versions())
                if version.label == label
            ),
            None,
        )

    @contextmanager
    def publish(self, label: str) -> Iterator[Version]:
        """Open a new version and commit it only if the block exits without an error or interrupt.

        Partial output for the same version left by a killed process is first moved to ``_abandoned``.
        """
        version = Version(self, self.count(), label)
        folder = SharedPath(self.spark, version.folder)
        if folder.exists():
            folder.move_to(
                f"{self.root}/_abandoned/{version.number:08d}-{uuid.uuid4().hex[:8]}"
            )
        try:
            yield version
            (marker := SharedPath(self.spark, version.path("_label"))).write_text(label)
        except BaseException:
            folder.remove()
            raise
        marker.move_to(self.marker(version.number).qualified())

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a new full snapshot of ``table`` and return the stored rows."""
        with self.publish(table) as version:
            return version.write(table, df)

    def read(self, paths: Sequence[str], schema: Schema | None = None) -> DataFrame:
        """Read Parquet directories. If ``paths`` is empty and ``schema`` is given, return an empty DataFrame."""
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"Nothing has been published in {self.root}")
            return local_table(self.spark, [], schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def paths(self, table: str, start: int, stop: int) -> list[str]:
        """Return the fewest directories covering the rows added to ``table`` by versions in ``[start, stop)``."""
        paths = []
        while stop > start:
            version = Version(self, stop - 1)
            paths.append(
                version.path(table if version.span == 1 else f"{table}.gathered")
            )
            stop -= version.span
        return paths

    def appended(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read all rows of a table written with ``Version.append``."""
        return self.read(self.paths(table, 0, self.count()), schema)

    def upserted(
        self, table: str, keys: Sequence[str], schema: Schema | None = None
    ) -> DataFrame:
        """Read the latest row per key, including ``written_in``, from a table written with ``Version.upsert``."""
        paths = self.paths(table, 0, self.count())
        if schema:
            schema = StructType(
                [*as_struct(schema), StructField(WRITTEN_IN, LongType())]
            )
        rows = self.read(paths, schema)
        return _get_latest_records(rows, keys) if len(paths) > 1 else rows


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_exprs = (
        F.expr(f"max_by({name}, {WRITTEN_IN}) AS {name}")
        for name in rows.columns
        if name not in keys
    )
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)
