"""Check that named tables persist across sessions and can be queried with SQL."""

from math import inf, nan

from riskgrove.plans.analysis.queries import ALERT_RECEIVERS_SQL, stored_tables_sql
from riskgrove.sources.store import Store
from riskgrove.sources.tables import attach_tables, replace_tables
from tests import tables
from tests.tables import make_df, make_txn


def test_new_session_queries_alert_receivers_from_latest_tables(spark, tmp_path):
    scored_rows = [("A", 1, "HIGH"), ("B", 1, "LOW"), ("N", 0, "NORMAL")]
    scored_df = spark.createDataFrame(
        scored_rows, "nameOrig string, is_anomaly int, risk_level string"
    )
    rows = [
        make_txn("A", "X"),
        make_txn("A", "X"),
        make_txn("B", "X", amount=inf),
        make_txn("N", "X"),
        make_txn(None, "X"),
        make_txn("N", "x"),
    ]
    rows += [
        make_txn("A", "A", amount=-5.0),
        make_txn("B", "N", amount=nan),
        make_txn("B", "N", amount=None),
        make_txn("A", None),
    ]
    for transactions in ([make_txn("A", "EARLIER")], rows):
        replace_tables(
            Store(spark, tmp_path),
            {"transactions": make_df(spark, transactions), "full_results": scored_df},
        )

    new_session = spark.newSession()
    assert attach_tables(Store(new_session, tmp_path)) == [
        "transactions",
        "full_results",
    ]
    expected = [
        ("A", 1, 1, -5.0, "HIGH"),
        ("N", 1, 1, 0.0, "NORMAL"),
        ("X", 3, 2, 200.0, None),
    ]
    assert sorted(new_session.sql(ALERT_RECEIVERS_SQL).collect()) == expected


def test_sql_result_is_persisted_as_table(spark, small_dir, tmp_path):
    result_df = stored_tables_sql(
        spark, small_dir, str(tmp_path), "SELECT count(*) AS n FROM transactions"
    )
    new_session = spark.newSession()
    attach_tables(Store(new_session, tmp_path))
    assert (
        result_df.collect()
        == new_session.table("answer").collect()
        == [(len(tables.read(small_dir, "wallet_txns")),)]
    )
