"""Streaming results must match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
import shutil
from contextlib import contextmanager
from functools import reduce
from math import inf, nan
from operator import add
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskgrove.plans.catalog import all_queries
from riskgrove.plans.incremental import queries
from riskgrove.sources import store as stores
from riskgrove.sources.store import Store
from riskgrove.streaming import ingest, monitors
from riskgrove.streaming.runner import STATE_PARTITIONS_SETTING, stream_feed
from tests import tables
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.tables import HEADER, line, make_message, make_txn

STREAMING_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}


@contextmanager
def crash(monkeypatch, root: str, after_publishing: bool):
    """Make the store at ``root`` fail just before, or just after, it publishes a version."""
    original_publish = Store.publish

    @contextmanager
    def failing_publish(store, label):
        with original_publish(store, label) as version:
            yield version
            if store.root == root and not after_publishing:
                raise OSError("simulated crash")
        if store.root == root:
            raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(Store, "publish", failing_publish)
        yield


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_batch_after_crash_recovery(
    spark, awkward_dir, tmp_path, monkeypatch, configure, name
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "Asia/Kolkata",
        }
    )
    monkeypatch.setattr(stores, "GATHER_EVERY", 2)
    table = "txn_files" if name == "stream_file_ingest" else "txn_feed"
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    rows = tables.read(awkward_dir, table)

    for batch_id in range(3):
        tables.write(data_dir, **{table: rows[batch_id::3]})
        if batch_id:
            with crash(monkeypatch, output_dir, after_publishing=batch_id == 1):
                STREAMING_QUERIES[name](spark, data_dir, output_dir)
        result_df = STREAMING_QUERIES[name](spark, data_dir, output_dir)
    assert [version.label for version in Store(spark, output_dir).versions()] == [
        "batch-0",
        "batch-1",
        "batch-2",
    ]
    assert_matches_sql(result_df, name, awkward_dir)


def test_streaming_file_ingest_matches_batch_load(spark, small_dir, tmp_path):
    queries.stream_file_ingest(spark, small_dir, str(tmp_path))
    assert_same_rows(
        Store(spark, tmp_path).appended("transactions").drop("line_id"),
        sql_rows(small_dir, "csv_load"),
    )


def test_ingest_folder_picks_up_new_files(spark, tmp_path):
    input_dir = Path(tmp_path / "in box")
    store = Store(spark, tmp_path / "out")
    input_dir.mkdir()
    lines_by_file = {
        "first day.csv": [line(), line(isFraud=1)],
        "bad.csv": [line(amount="abc")],
        "c.csv": [line()],
    }
    for name, lines in lines_by_file.items():
        (input_dir / name).write_text("\n".join([HEADER, *lines]))
        if name == "c.csv":
            # A file moved into the directory keeps its original modification time, which can be arbitrarily old.
            os.utime(input_dir / name, (1e9, 1e9))
        ingest.ingest_folder(spark, str(input_dir), store).awaitTermination()
    statuses_df = ingest.read_file_statuses(store).orderBy("file_id").drop("file_id")
    assert list(map(tuple, statuses_df.collect())) == [
        ("LOADED", 0, 2, 1),
        ("BAD_VALUES", 1, 0, 0),
        ("LOADED", 0, 1, 0),
    ]


def test_running_stream_processes_new_data(spark, tmp_path):
    data_dir = tables.write(tmp_path / "data", txn_feed=[make_message(1)] * 30_000)
    store = Store(spark, tmp_path / "out")
    stream = monitors.track_volume(
        stream_feed(spark, data_dir), store, every="100 milliseconds"
    )
    try:
        stream.processAllAvailable()
        tables.write(
            data_dir,
            txn_feed=[make_message(1), make_message(2, amount=50.0, isFlaggedFraud=1)],
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_same_rows(
        monitors.read_tracked_volume(store), [(1, "PAYMENT", 2, 1, 150.0, 100.0)]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_local_state_defaults_to_one_partition_per_core(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    queries.stream_feed_ingest(
        session,
        tables.write(tmp_path / "data", txn_feed=[make_message(1)]),
        str(tmp_path / "out"),
    )
    assert (
        len(list(tmp_path.glob("out/_checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


def test_state_partitions_can_be_set_independently_of_shuffle_partitions(
    spark, tmp_path, configure
):
    configure({STATE_PARTITIONS_SETTING: "3"})
    queries.stream_feed_ingest(
        spark,
        tables.write(tmp_path / "data", txn_feed=[make_message(1)]),
        str(tmp_path / "out"),
    )
    assert len(list(tmp_path.glob("out/_checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("name", ["stream_risk_alerts"])
def test_micro_batch_does_not_rescan_history_or_earlier_batches(
    spark, tmp_path, configure, recorded, name
):
    configure({STATE_PARTITIONS_SETTING: "1"})
    rows = [
        (f"C{n % 50}", f"C{n % 7}", ("TRANSFER", "CASH_OUT")[n % 2], float(n % 9 + 1))
        for n in range(2000)
    ]
    feed = [make_message(txn_id, *row) for txn_id, row in enumerate(rows)]
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    tables.write(
        data_dir,
        wallet_txns=[make_txn(*row) for row in rows],
        txn_feed=feed,
        saved_forest=tables.STUMP,
    )
    STREAMING_QUERIES[name](spark, data_dir, output_dir)
    tables.write(data_dir, txn_feed=[make_message(-1, *rows[0])])
    with recorded() as metrics:
        STREAMING_QUERIES[name](spark, data_dir, output_dir)
    assert Store(spark, output_dir).count() == 2 and 0 < metrics.rows_read < 20
