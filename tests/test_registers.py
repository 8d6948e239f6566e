"""Check that incrementally maintained tables do not depend on how batches are split, ordered or replayed."""

import pytest

from riskgrove.operators.profiles import customer_profiles
from riskgrove.plans.incremental import queries
from riskgrove.registers.alerts import AlertRegister
from riskgrove.registers.profiles import ProfileTable
from riskgrove.registers.verdicts import VerdictTable
from riskgrove.sources.store import Store
from riskgrove.workspace import local_table
from tests import tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import make_df, make_message, make_txn


def test_incremental_profiles_match_full_recompute(spark, awkward_dir, tmp_path):
    history = tables.read(awkward_dir, "wallet_txns")
    table = ProfileTable(Store(spark, tmp_path))
    table.start_from(make_df(spark, history[0::3]))
    for batch in (history[1::3], history[1::6] + history[2::3] * 2, history[2::3]):
        table.merge(make_df(spark, batch).withColumnRenamed("row_no", "txn_id"))
    assert table.store.count() == 3
    assert_same_rows(
        table.read().drop("merge_action"), customer_profiles(make_df(spark, history))
    )


def test_merges_large_batch_with_edge_cases_and_duplicates(
    spark, awkward_dir, tmp_path, as_if_large
):
    assert_matches_sql(
        queries.alert_register_merge(spark, awkward_dir, tmp_path),
        "alert_register_merge",
        awkward_dir,
    )
    assert_matches_sql(
        ProfileTable(Store(spark, tmp_path / "profiles")).read(),
        "feature_table_merge",
        awkward_dir,
    )


def test_large_batch_is_joined_to_each_stored_table_once(
    spark, tmp_path, as_if_large, recorded
):
    table = ProfileTable(Store(spark, tmp_path))
    table.start_from(make_df(spark, [make_txn(f"C{n}") for n in range(1000)]))
    with recorded() as metrics:
        table.merge(
            make_df(
                spark, [make_message(n, f"C{n}") for n in range(500, 1500)], "txn_feed"
            )
        )
    assert "LeftSemi" not in metrics.plans
    action_counts = (
        table.read()
        .groupBy("merge_action", "total_transactions", "unique_destinations")
        .count()
    )
    assert_same_rows(
        action_counts,
        [("UNCHANGED", 1, 1, 500), ("UPDATED", 2, 1, 500), ("INSERTED", 1, 1, 500)],
    )


def test_alert_register_merge_is_idempotent(spark, small_dir, tmp_path):
    queries.alert_register_merge(spark, small_dir, str(tmp_path))
    assert_matches_sql(
        queries.alert_register_merge(spark, small_dir, str(tmp_path)),
        "alert_register_merge",
        small_dir,
    )
    assert len(Store(spark, tmp_path).versions()) == 2


def test_alert_register_merges_new_feed_messages(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    tables.write(
        data_dir,
        wallet_txns=[make_txn(f"C{n}") for n in range(300)],
        txn_feed=[],
        saved_forest=tables.STUMP,
    )
    assert queries.alert_register_merge(spark, data_dir, output_dir).count() == 0
    tables.write(data_dir, txn_feed=[make_message(1, "C7", amount=5000.0)])
    register = queries.alert_register_merge(spark, data_dir, output_dir)
    assert_same_rows(
        register.drop("current_risk_score"), [("C7", "NEW", "NORMAL", "HIGH")]
    )


def test_alert_register_retains_previously_flagged_customers(spark, tmp_path):
    register = AlertRegister(Store(spark, tmp_path))
    runs = [
        {"A": "HIGH", "B": "LOW", "C": "LOW", "D": "LOW", "E": "LOW"},
        {"A": "NORMAL", "B": "NORMAL", "C": "LOW", "D": "LOW", "E": "LOW"},
        {
            "A": "NORMAL",
            "B": "HIGH",
            "C": "MEDIUM",
            "D": "LOW",
            "F": "LOW",
            "G": "NORMAL",
        },
    ]
    for run_index, risk_levels in enumerate(runs):
        rows = [
            (name, int(level != "NORMAL"), 0.5, level)
            for name, level in risk_levels.items()
        ]
        scored_df = local_table(
            spark,
            rows,
            "nameOrig string, is_anomaly int, risk_score double, risk_level string",
        )
        register.merge(scored_df, f"run-{run_index}")
    assert_same_rows(
        register.read().drop("current_risk_score"),
        [
            ("A", "DROPPED", "NORMAL", "NORMAL"),
            ("B", "NEW", "NORMAL", "HIGH"),
            ("C", "REGRADED", "LOW", "MEDIUM"),
            ("D", "UNCHANGED", "LOW", "LOW"),
            ("E", "DROPPED", "LOW", None),
            ("F", "NEW", None, "LOW"),
        ],
    )


@pytest.mark.parametrize("n_alerts", [0, 10])
def test_alert_register_merge_scans_input_once(spark, tmp_path, recorded, n_alerts):
    register = AlertRegister(Store(spark, tmp_path))
    scored_df = spark.range(1000).selectExpr(
        "string(id) AS nameOrig",
        f"int(id < {n_alerts}) AS is_anomaly",
        "0.5D AS risk_score",
        f"IF(id < {n_alerts}, 'LOW', 'NORMAL') AS risk_level",
    )
    with recorded() as metrics:
        register.merge(scored_df, "everybody")
    assert metrics.rows_read == 1000 + n_alerts and "Sort" not in metrics.plans
    register.merge(scored_df.limit(0), "nobody")
    assert_same_rows(
        register.read(),
        [(str(n), "DROPPED", "LOW", None, None) for n in range(n_alerts)],
    )
    register.merge(scored_df, "everybody again")
    assert_same_rows(
        register.read(), [(str(n), "NEW", None, "LOW", 0.5) for n in range(n_alerts)]
    )


def test_verdict_upsert_handles_overlapping_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    reviews = tables.read(awkward_dir, "case_reviews")
    table = VerdictTable(Store(spark, tmp_path))
    for batch in (reviews[60:], reviews[:30], reviews[20:70]):
        table.merge(make_df(spark, batch, "case_reviews"))
    assert_matches_sql(table.read(), "review_verdict_upsert", awkward_dir)
    n_valid = sum(row.n_reviews for row in table.read().collect())
    assert n_valid + table.unusable().count() == len(
        {row["review_id"] for row in reviews}
    )
