"""Tests for merges into the day-partitioned history: deduplication, partition rewrites and atomicity."""

from pathlib import Path

import pytest

from riskgrove.registers.history import DailyHistory
from riskgrove.sources.store import Store, Version
from tests.tables import make_df, make_message, make_txn


@pytest.fixture
def history(spark, tmp_path) -> DailyHistory:
    history = DailyHistory(Store(spark, tmp_path))
    history.start_from(make_df(spark, [make_txn(step=24), make_txn(step=25)]))
    return history


def merge(history: DailyHistory, *messages: dict) -> None:
    history.merge(make_df(history.store.spark, messages, "txn_feed"))


def keys(df) -> list[tuple]:
    return sorted(
        tuple(row) for row in df.select("source", "source_id", "day_no").collect()
    )


def test_merge_deduplicates_overlapping_batches_and_rewrites_only_affected_partitions(
    history,
):
    message = make_message(1, step=49)
    invalid_messages = [make_message(8, step=None), make_message(9, None)]
    merge(history, message, message, *invalid_messages)
    partitions_before = history.folders()
    second_batch = [
        message,
        make_message(2, step=1),
        make_message(3, step=1),
        make_message(4, step=-24),
        *invalid_messages,
    ]
    merge(history, *second_batch)
    merge(history, *second_batch)

    feed_keys = [("FEED", 1, 3), ("FEED", 2, 1), ("FEED", 3, 1), ("FEED", 4, -1)]
    assert keys(history.read()) == [*feed_keys, ("HISTORY", 1, 1), ("HISTORY", 2, 2)]
    assert keys(history.read().filter("isFraud IS NULL")) == feed_keys
    assert sorted(row.txn_id for row in history.set_aside().collect()) == [8, 9]
    assert {
        day
        for day, path in history.folders().items()
        if path != partitions_before.get(day)
    } == {-1, 1}
    assert history.store.count() == 3
    assert (
        len(history.read().inputFiles()) == 4
        and len(history.read([1, 77]).inputFiles()) == 1
    )


def test_interrupted_merge_leaves_history_unchanged_and_can_be_retried(
    history, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    keys_before = keys(history.read())
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Version, "write_json", raise_interrupt)
        merge(history, make_message(1))
    assert keys(history.read()) == keys_before
    merge(history, make_message(1))
    assert keys(history.read()) == [("FEED", 1, 1), *keys_before]


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path, as_if_large):
    history = DailyHistory(Store(spark, tmp_path), rows_per_file=50)
    history.start_from(
        make_df(spark, [make_txn()] * 300 + [make_txn(step=30)] * 50).drop(
            "isFlaggedFraud"
        )
    )
    n_files = {
        day: len(list(Path(path).glob("*.parquet")))
        for day, path in history.folders().items()
    }
    assert 1 < n_files[1] <= 6 and n_files[2] == 1 and history.read().count() == 350


def test_merge_requires_existing_history(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No history"):
        merge(DailyHistory(Store(spark, tmp_path)), make_message(1))
