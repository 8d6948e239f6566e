"""Test the versioned store and scratch tables."""

from pathlib import Path

import pytest

from riskgrove import workspace
from riskgrove.sources import store as stores
from riskgrove.sources.store import Store
from riskgrove.sources.tables import attach_tables, replace_table
from tests.compare import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a store")


def test_replace_table_overwrites_previous_load(spark, store):
    replace_table(store, "numbers", spark.range(10))
    replace_table(store, "numbers", spark.range(20, 23))
    assert_same_rows(
        spark.sql("WITH n AS (SELECT * FROM numbers) SELECT id FROM n"),
        [(20,), (21,), (22,)],
    )
    new_session = spark.newSession()
    assert (
        attach_tables(Store(new_session, store.root)) == ["numbers"]
        and new_session.table("numbers").count() == 3
    )


@pytest.mark.parametrize("stop", [RuntimeError, KeyboardInterrupt, SystemExit])
def test_interrupted_write_is_rolled_back(spark, store, stop):
    store.replace("numbers", spark.range(3))
    with pytest.raises(stop), store.publish("stopped") as aborted_version:
        aborted_version.write("numbers", spark.range(5))
        raise stop
    assert not Path(aborted_version.folder).exists()
    assert store.appended("numbers").count() == 3 and store.find("stopped") is None


def test_uncommitted_files_from_killed_process_are_quarantined(spark, store):
    spark.range(7).write.parquet(f"{store.root}/v00000000/half")
    store.replace("numbers", spark.range(3))
    assert (
        not store.latest().has("half")
        and len(list(Path(store.root).glob("_abandoned/*/half"))) == 1
    )


def test_deliver_replaces_output_dir_and_rejects_unmanaged_dir(store):
    def publish_report(name: str, content: int) -> str:
        with store.publish("report") as version:
            version.write_json(f"{name}/figure", content)
        return version.deliver(name)

    assert (
        publish_report("today", 1)
        == publish_report("today", 2)
        == f"{store.root}/today"
    )
    assert (
        Path(store.root, "today/figure").read_text() == "2"
        and store.versions()[0].read_json("today/figure") == 1
    )
    Path(store.root, "foreign").mkdir()
    with pytest.raises(FileExistsError):
        publish_report("foreign", 3)


def test_reader_sees_version_published_by_another_writer(spark, store):
    reader = Store(spark, store.root)
    with pytest.raises(FileNotFoundError):
        reader.latest()
    store.replace("numbers", spark.range(3))
    assert reader.latest().label == "numbers"


def test_appends_and_upserts_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "GATHER_EVERY", 2)
    expected = {}
    for version_number in range(7):
        changes = {
            version_number: "new",
            version_number
            // 2: None if version_number == 4 else f"changed by {version_number}",
        }
        expected |= changes
        with store.publish("changes") as version:
            changes_df = workspace.local_table(
                spark, changes.items(), "id int, text string"
            )
            written_df = version.upsert("rows", changes_df, ["id"])
            version.append(
                "log", spark.range(version_number, version_number + 1, numPartitions=1)
            )
        assert dict(written_df.collect()) == changes
        assert_same_rows(
            store.upserted("rows", ["id"]).select("id", "text"), expected.items()
        )
    assert_same_rows(
        store.appended("log"), [(version_number,) for version_number in range(7)]
    )
    assert [Path(path).parent.name for path in store.paths("log", 0, 7)] == [
        "v00000006",
        "v00000005",
        "v00000003",
    ]


def test_versions_are_counted_without_listing_and_labels_are_not_paths(spark, store):
    for version_number in range(13):
        assert Store(spark, store.root).count() == version_number
        with store.publish(f"../{version_number}"):
            pass
    assert store.find("../5").number == 5 and [
        path.name for path in Path(store.root).parent.iterdir()
    ] == ["a store"]


def test_scratch_tables_use_configured_checkpoint_dir(
    spark, tmp_path, configure, monkeypatch
):
    workspace.shared_folder(spark)
    monkeypatch.setattr(workspace, "_own_folders", set())
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    original_dir = spark.conf.get(workspace.CHECKPOINT_SETTING, "")
    spark.conf.set(workspace.CHECKPOINT_SETTING, str(tmp_path))
    try:
        (tmp_path / "of another job").mkdir()
        assert all(
            str(tmp_path) in path
            for path in workspace.materialize(spark.range(3), "numbers").inputFiles()
        )
        workspace.release_scratch(spark)
    finally:
        spark.conf.set(workspace.CHECKPOINT_SETTING, original_dir)
    assert [path.name for path in tmp_path.iterdir()] == ["of another job"]
