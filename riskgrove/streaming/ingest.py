"""Streaming ingestion of the live feed and incoming CSV files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskgrove.functions.steps import STEPS_PER_DAY, timestamp_to_step
from riskgrove.schema import CUSTOMER
from riskgrove.sources.csv_files import load_delivery
from riskgrove.sources.deliveries import Delivery
from riskgrove.sources.store import Store, Version
from riskgrove.streaming.runner import file_stream_reader, deduplicate_messages, start


def ingest_feed(
    feed: DataFrame,
    store: Store,
    every: str | None = None,
    late_threshold_hours: int = STEPS_PER_DAY,
) -> StreamingQuery:
    """Deduplicate messages and append them to ``accepted``, or to ``rejected`` if the step or sender is null.

    A message that arrives more than ``late_threshold_hours`` after its step has ended is accepted as LATE.
    """
    status = (
        F.when(F.isnull("step") | F.isnull(CUSTOMER), "REJECTED")
        .when(
            timestamp_to_step("received_at") - F.col("step") > late_threshold_hours,
            "LATE",
        )
        .otherwise("ON_TIME")
    )

    def write_batch(batch_df: DataFrame, version: Version) -> None:
        batch_df.persist()
        try:
            version.append("accepted", batch_df.filter("status != 'REJECTED'"))
            version.append("rejected", batch_df.filter("status = 'REJECTED'"))
        finally:
            batch_df.unpersist()

    return start(
        deduplicate_messages(feed).withColumn("status", status),
        store,
        write_batch,
        every=every,
    )


def _ingest_files(
    file_stream: DataFrame,
    build_delivery: Callable[[DataFrame, Version], Delivery],
    store: Store,
    every: str | None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, version: Version) -> None:
        version.append(
            "transactions", load_delivery(build_delivery(batch_df, version), version)
        )

    return start(file_stream, store, write_batch, every=every)


def ingest_announced_files(
    file_stream: DataFrame,
    read_lines: Callable[[], DataFrame],
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Validate each file in a stream of file notifications and append the valid ones to ``transactions``.

    Args:
        file_stream: A stream with one row per file, added once all its lines have been collected.
        read_lines: Returns the current snapshot of the file lines table.
    """

    def build_delivery(batch_df: DataFrame, version: Version) -> Delivery:
        new_files = version.write("arrivals", batch_df)
        # The range filter is pushed down, so the scan skips data that only contains lines from other batches.
        min_file_id, max_file_id = new_files.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        return Delivery(
            new_files,
            read_lines().filter(F.col("file_id").between(min_file_id, max_file_id)),
        )

    return _ingest_files(file_stream, build_delivery, store, every)


def ingest_folder(
    spark: SparkSession,
    input_dir: str,
    store: Store,
    every: str | None = None,
    max_files: int = 1000,
) -> StreamingQuery:
    """Validate each CSV file moved into ``input_dir`` and append the valid ones to ``transactions``."""
    # Only the paths are streamed, at most max_files per batch; the content is read in parallel splits.
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    file_stream = file_stream_reader(spark, schema, max_files).load(
        input_dir, format="binaryFile"
    )

    def build_delivery(batch_df: DataFrame, version: Version) -> Delivery:
        paths = sorted(row.path for row in batch_df.collect())
        return Delivery.from_files(
            spark, paths, first_file_id=version.number * max_files + 1
        )

    return _ingest_files(file_stream.select("path"), build_delivery, store, every)


def read_file_statuses(store: Store) -> DataFrame:
    """Return each processed file's validation status with its total and fraudulent row counts in ``transactions``."""
    by_file = store.appended("transactions").groupBy("file_id")
    counts = by_file.agg(
        F.count("*").alias("n_rows"), F.expr("count_if(isFraud = 1) AS n_fraud")
    )
    return (
        store.appended("files")
        .select("file_id", "status", "n_bad_lines")
        .join(counts, "file_id", "left")
        .fillna(0)
    )
