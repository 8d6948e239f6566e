"""Tests that compare sketch estimates with exact values and evaluate the supervised model on held-out weeks."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from riskgrove.operators import sketches
from riskgrove.plans.estimates import queries
from riskgrove.plans.modelling.queries import supervised_fraud_baseline
from riskgrove.schema import CUSTOMER_FEATURES
from tests import tables
from tests.compare import assert_same_rows, sql_rows
from tests.plain_forest import clean_feature_matrix
from tests.tables import make_message, make_txn


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_threshold_matches_contamination_rate(spark, medium_dir):
    rows = queries.approx_contamination_cut(spark, medium_dir).collect()
    scores = [(name, score) for name, _, score in sql_rows(medium_dir, "forest_score")]
    assert_same_rows([row[:2] for row in rows], scores)
    (threshold,) = {row.threshold for row in rows}
    assert all(row.is_anomaly == (row.score > threshold) for row in rows)
    assert sum(row.is_anomaly for row in rows) == pytest.approx(
        0.01 * len(rows), abs=0.0005 * len(rows) + 1
    )


def test_approx_threshold_on_large_input(spark):
    flagged_df = sketches.flag_by_approximate_threshold(
        spark.range(1_000_000).selectExpr("abs(hash(id)) / 3e9 AS score")
    )
    assert flagged_df.filter("is_anomaly = 1").count() == pytest.approx(10_000, abs=200)


def test_feature_percentiles(spark, data_dir):
    matrix = np.array(
        [row[1:] for row in sql_rows(data_dir, "customer_features")], float
    )
    columns = dict(zip(CUSTOMER_FEATURES, matrix.T, strict=True))
    rows = queries.approx_feature_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 66
    for feature, percentile, n, estimate in rows:
        values = columns[feature][np.isfinite(columns[feature])]
        assert n == len(values)
        assert (values < estimate - 1e-6).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= estimate + 1e-6).sum() >= (percentile / 100 - 0.001) * n - 1


def test_feature_percentiles_without_customers(spark, empty_dir):
    assert [
        row[2:] for row in queries.approx_feature_quantiles(spark, empty_dir).collect()
    ] == [(0, None)] * 66


def test_busiest_accounts_match_exact_counts(spark, data_dir):
    expected = []
    for side, column in (("SENDER", "nameOrig"), ("RECEIVER", "nameDest")):
        counts = Counter(
            row[column]
            for row in tables.read(data_dir, "wallet_txns")
            if row[column] is not None
        )
        total_rows = counts.total()
        expected += [
            (side, name, total_rows, n)
            for name, n in counts.items()
            if 500 * n >= total_rows
        ]
    assert_same_rows(queries.approx_busiest_accounts(spark, data_dir), expected)


def test_active_customer_estimates_are_within_tolerance(spark, data_dir):
    senders = defaultdict(list)
    for row in tables.read(data_dir, "wallet_txns"):
        senders[(row["step"] - 1) // 24 + 1].append(row["nameOrig"])
    rows = queries.approx_active_customers(spark, data_dir).collect()
    assert {row.day_no: row.n_transactions for row in rows} == {
        day: len(names) for day, names in senders.items()
    }
    for row in rows:
        senders_7d = {
            name
            for day in range(row.day_no - 6, row.day_no + 1)
            for name in senders[day]
        }
        assert row[2:] == pytest.approx(
            (len(set(senders[row.day_no]) - {None}), len(senders_7d - {None})), rel=0.03
        )


def test_distinct_destination_estimates_are_within_tolerance(spark, data_dir):
    receivers = defaultdict(set)
    for row in tables.read(data_dir, "wallet_txns") + tables.read(data_dir, "txn_feed"):
        receivers[row["nameOrig"]].add(row["nameDest"])
    exact = {
        name: len(destinations - {None})
        for name, destinations in receivers.items()
        if name is not None
    }
    assert dict(
        queries.approx_unique_destinations(spark, data_dir).collect()
    ) == pytest.approx(exact, rel=0.03)


def test_destination_sketch_size_is_bounded(spark):
    payments_df = spark.range(500_000).selectExpr(
        "'hub' AS nameOrig", "string(id) AS nameDest"
    )
    sketch_df = sketches.destination_sketches(payments_df)
    assert len(sketch_df.first().destinations) < 17_000
    assert sketches.estimate_destinations(
        sketch_df
    ).first().destinations_estimate == pytest.approx(500_000, rel=0.03)


def test_incremental_sketch_update_does_not_require_history(spark, tmp_path):
    initial_dir = tables.write(
        tmp_path / "first",
        wallet_txns=[make_txn("A", "X")],
        txn_feed=[make_message(1, "A", "Y")],
    )
    incremental_dir = tables.write(
        tmp_path / "later",
        txn_feed=[make_message(2, "A", "X"), make_message(3, "A", "Z")],
    )
    for data_dir, n in ((initial_dir, 2), (incremental_dir, 3)):
        assert_same_rows(
            queries.approx_unique_destinations(spark, data_dir, str(tmp_path / "out")),
            [("A", n)],
        )


def compute_roc_auc(scores, labels) -> float:
    positive_scores = np.array(scores)[labels == 1, None]
    negative_scores = np.array(scores)[labels == 0]
    return np.mean(
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    )


def test_supervised_baseline_outperforms_amount_ranking_on_holdout(
    spark, medium_dir, tmp_path
):
    history = tables.read(medium_dir, "wallet_txns")
    training = [row for row in history if row["step"] <= 504]
    holdout = [row for row in history if row["step"] > 504]
    predicted = {
        row.row_no: row.fraud_probability
        for row in supervised_fraud_baseline(spark, medium_dir).collect()
    }
    labels = np.array([row["isFraud"] for row in holdout])
    probabilities = [predicted[row["row_no"]] for row in holdout]
    assert len(predicted) == len(holdout) and all(0 <= p <= 1 for p in probabilities)
    assert compute_roc_auc(probabilities, labels) > compute_roc_auc(
        clean_feature_matrix(holdout, ["amount"])[:, 0], labels
    )
    assert (
        0.5 < np.mean(probabilities) / np.mean([row["isFraud"] for row in training]) < 2
    )

    subset_dir = tables.write(
        tmp_path,
        wallet_txns=[row | {"isFraud": 1} for row in holdout[:50]] + training[::-1],
    )
    rerun_rows = supervised_fraud_baseline(spark, subset_dir).collect()
    assert all(row.fraud_probability == predicted[row.row_no] for row in rerun_rows)


@pytest.mark.parametrize("labels, probability", [([], 0.0), ([0, 0], 0.0), ([1], 1.0)])
def test_supervised_baseline_without_both_classes(spark, tmp_path, labels, probability):
    rows = [make_txn(amount=None, kind=None, step=600)] + [
        make_txn(isFraud=label) for label in labels
    ]
    assert_same_rows(
        supervised_fraud_baseline(spark, tables.write(tmp_path, wallet_txns=rows)),
        [(1, 0, probability)],
    )
