"""These tests use Derby embedded in the Spark process; no server is started."""

import pytest

from riskgrove.errors import ConfigError, LoadError
from riskgrove.sources import database
from riskgrove.sources.database import DatabaseTable
from riskgrove.sources.tables import read_history
from tests.compare import assert_same_rows
from tests.tables import make_df, make_txn

TABLE = DatabaseTable("jdbc:derby:memory:tests;create=true")


def test_replace_preserves_edge_case_values(spark, awkward_dir):
    TABLE.replace(make_df(spark, [make_txn("earlier load")]))
    history_df = read_history(spark, awkward_dir)
    assert_same_rows(TABLE.replace(history_df), history_df)


def test_read_deduplicates_rows_from_task_retries(spark):
    txns_df = make_df(spark, [make_txn(), make_txn()])
    TABLE.replace(txns_df)
    stored_df = spark.read.jdbc(TABLE.url, TABLE.name)
    spark.createDataFrame(stored_df.collect(), stored_df.schema).write.jdbc(
        TABLE.url, TABLE.name, mode="append"
    )
    assert_same_rows(TABLE.read(spark), txns_df)


def test_replace_tolerates_duplicates_and_raises_on_missing_rows(spark, monkeypatch):
    txns_df = make_df(spark, [make_txn(), make_txn()])
    encode = database._encode
    monkeypatch.setattr(database, "_encode", lambda df: encode(df.union(df.limit(1))))
    assert_same_rows(TABLE.replace(txns_df), txns_df)
    monkeypatch.setattr(database, "_encode", lambda df: encode(df.limit(1)))
    with pytest.raises(LoadError, match="holds 1 rows after a load of 2"):
        TABLE.replace(txns_df)


def test_cluster_requires_explicit_jdbc_url(spark, configure, monkeypatch):
    monkeypatch.setattr(database, "is_local", lambda session: False)
    with pytest.raises(ConfigError):
        DatabaseTable.from_session(spark)
    configure({database.URL_SETTING: TABLE.url})
    assert DatabaseTable.from_session(spark) == TABLE
