"""Helpers for reading tables as streams and writing streams to stores with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from riskgrove.schema import FEED_SCHEMA
from riskgrove.session import changed_settings, is_local
from riskgrove.sources.store import Store, Version
from riskgrove.sources.tables import FEED, HISTORY, read_history, read_table
from riskgrove.workspace import Schema

# Number of state store partitions for a new stream. It cannot be changed after the first start.
STATE_PARTITIONS_SETTING = "spark.riskgrove.state.partitions"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Messages and their duplicates can arrive arbitrarily late, so no watermark can bound the state. Unless the
# session overrides these defaults, state is kept in RocksDB rather than on the heap, with changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each of the many small RocksDB instances preallocates about 70 MB of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def file_stream_reader(
    spark: SparkSession, schema: str, max_files: int
) -> DataStreamReader:
    """Return a reader limited to ``max_files`` per batch. Overrides ``maxFileAge``, whose default skips week-old files."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files, maxFileAge="36500d"
    )


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob. File streams require a directory or a glob, and a glob also matches single-file tables."""
    parent_dir, _, name = path.rpartition("/")
    return f"{parent_dir}/{{{name}}}"


def stream_table(
    spark: SparkSession, data_dir: str, table: str, schema: str, max_files: int = 1000
) -> DataFrame:
    """Read a Parquet table as a file stream, including files added later."""
    # Fail fast with a batch read: a stream would wait for a missing table and read missing columns as null.
    read_table(spark, data_dir, table)
    return file_stream_reader(spark, schema, max_files).parquet(
        _to_glob_pattern(f"{data_dir}/{table}.parquet")
    )


def stream_in_single_batch(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Stream a Parquet table with all its files in the first batch, to bootstrap state before it is used."""
    return spark.readStream.schema(schema).parquet(_to_glob_pattern(path))


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the historical transactions, all in the first batch."""
    return stream_in_single_batch(
        spark, f"{data_dir}/{HISTORY}.parquet", read_history(spark, data_dir).schema
    )


def stream_feed(spark: SparkSession, data_dir: str, max_files: int = 1000) -> DataFrame:
    """Stream the live feed, including redelivered messages."""
    return stream_table(spark, data_dir, FEED, FEED_SCHEMA, max_files)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``txn_id``, regardless of how far apart the duplicates arrive."""
    return messages.dropDuplicates(["txn_id"])


def deduplicate_skewed_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a skewed stream, where copies of a single row may make up much of the data.

    Streaming deduplication has no partial aggregation, so all copies would be shuffled to one task.
    To avoid this, rows are first deduplicated map-side within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings so that a streaming query can copy them at startup."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each state partition is a database committed on every batch, and local mode needs no headroom to scale out.
        defaults[_SHUFFLE_PARTITIONS_SETTING] = str(
            spark.sparkContext.defaultParallelism
        )
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    if n_partitions := spark.conf.get(STATE_PARTITIONS_SETTING, None):
        settings[_SHUFFLE_PARTITIONS_SETTING] = n_partitions
    with changed_settings(spark, settings):
        yield


def start(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Version], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Publish each micro-batch as one version of ``store``, which also holds the stream's checkpoint.

    Restarting with the same store resumes from the checkpoint. Writes are idempotent: a replayed batch
    that was already published is detected by its label, so no data is lost or duplicated.

    Args:
        write_batch: Writes a batch's tables to its version.
        every: The trigger interval, such as "1 minute". If omitted, the stream processes the available data and stops.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if store.count() and store.latest().label == label:
            # The replayed batch must still run so that stateful operators commit their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with store.publish(label) as version:
                write_batch(batch_df, version)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _state_settings(stream.sparkSession):
        return writer.start(checkpointLocation=f"{store.root}/_checkpoint")
