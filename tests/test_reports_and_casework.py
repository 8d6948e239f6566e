"""Test report tables against hand-computed values and Shapley values against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest

from riskgrove.operators import casework, evaluation, reports
from riskgrove.operators.correlation import correlation_matrix
from riskgrove.plans.scoring import queries
from riskgrove.schema import CUSTOMER_FEATURES
from riskgrove.workspace import local_table
from tests import plain_forest, tables
from tests.compare import assert_same_rows, sql_rows


def test_histogram_bin_edges_and_constant_group(spark):
    scored_df = local_table(
        spark,
        [(0, float(x)) for x in range(5)] + [(1, 3.0)] * 2,
        "is_anomaly int, risk_score double",
    )
    assert_same_rows(
        reports.risk_histogram(scored_df, bins=2),
        [
            (0, 0, 0.0, 2.0, 2, 0.2),
            (0, 1, 2.0, 4.0, 3, 0.3),
            (1, 0, 2.5, 3.0, 0, 0.0),
            (1, 1, 3.0, 3.5, 2, 2.0),
        ],
    )


def test_box_plot_whiskers_end_between_quartiles_and_iqr_fences(spark):
    ratios = [(0, x) for x in [0.0, 0.25, 0.25, *[0.5] * 5, 1.0]] + [
        (1, x) for x in [0.0, 0.0, 0.0, 1.0]
    ]
    assert_same_rows(
        reports.cashout_box(
            local_table(spark, ratios, "is_anomaly int, cashout_ratio double")
        ),
        [(0, 9, 0.25, 0.5, 0.5, 0.0, 0.5, 1), (1, 4, 0.0, 0.0, 0.25, 0.0, 0.25, 1)],
    )


def test_correlation_skips_incomplete_pairs_and_constant_features(spark):
    rows = [
        (1.0, 1.0, 0.1),
        (2.0, 3.0, 0.1),
        (4.0, 4.0, 0.1),
        (9.0, None, 0.1),
        (np.inf, 7.0, 5.0),
    ]
    matrix = correlation_matrix(
        local_table(spark, rows, "a double, b double, c double"), ["a", "b", "c"]
    )
    cells = {row[:2]: row[2:] for row in matrix.collect()}
    assert len(cells) == 9 and cells["a", "b"] == cells["b", "a"] == pytest.approx(
        (3, 13 / 14)
    )
    assert (cells["a", "c"], cells["c", "c"]) == ((4, None), (5, 1))


def test_correlation_is_accurate_across_batches_with_large_mean(spark):
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "1e9 + id / 100 AS a", "id + hash(id) / 1e5 AS b"
    )
    actual = correlation_matrix(df, ["a", "b"]).where("feature_a != feature_b").first()
    assert actual.correlation == pytest.approx(
        np.corrcoef(np.array(df.collect()).T)[0, 1], abs=1e-9
    )


def test_correlation_matches_pandas_for_all_null_patterns(spark):
    column_exprs = {"a": "id", "b": "id % 977", "c": "id * id", "d": "hash(id)"}
    nullable_exprs = (
        f"IF(hash(id, '{name}') % 4 = 0, NULL, double({expr})) AS {name}"
        for name, expr in column_exprs.items()
    )
    df = spark.range(50_000, numPartitions=2).selectExpr(*nullable_exprs)
    expected = df.toPandas().corr()
    for cell in correlation_matrix(df, list(column_exprs)).collect():
        assert cell.correlation == pytest.approx(
            expected[cell.feature_a][cell.feature_b], abs=1e-10
        )


def test_roc_auc_counts_ties_as_half(spark):
    labelled_df = local_table(
        spark,
        [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)],
        "score double, is_real_fraud int",
    )
    assert_same_rows(
        evaluation.compute_ranking_metrics(labelled_df),
        [(4, 2, 3.5 / 4, (1 + 2 / 3) / 2)],
    )


def test_alert_shapley_values_are_additive_and_match_reference(spark, awkward_dir):
    explanations = defaultdict(dict)
    for row in queries.alert_shapley_values(spark, awkward_dir).collect():
        explanations[row.nameOrig] |= {
            row.feature: row.contribution,
            "base": row.base_path_length,
        }
    alerts = (
        queries.scored_customers(spark, awkward_dir).where("is_anomaly = 1").collect()
    )
    path_lengths = {
        name: length for name, length, _ in sql_rows(awkward_dir, "forest_score")
    }
    assert {
        name: sum(contributions.values())
        for name, contributions in explanations.items()
    } == pytest.approx(
        {alert.nameOrig: path_lengths[alert.nameOrig] for alert in alerts}, abs=1e-10
    )
    forest = plain_forest.group_nodes_by_tree(tables.read(awkward_dir, "saved_forest"))
    for alert, features in zip(
        alerts[:3],
        plain_forest.clean_feature_matrix(alerts[:3], CUSTOMER_FEATURES),
        strict=True,
    ):
        values, base = plain_forest.shapley_values(forest, features)
        expected = dict(zip(CUSTOMER_FEATURES, values, strict=True), base=base)
        assert explanations[alert.nameOrig] == pytest.approx(expected, abs=1e-10)


def test_audit_sample_is_uniform_and_deterministic(spark):
    scored_df = spark.range(10_000).selectExpr(
        "format_string('C%05d', id) AS nameOrig",
        "id / 10000 AS risk_score",
        "IF(id < 9000, 'NORMAL', IF(id < 9980, 'LOW', 'HIGH')) AS risk_level",
    )
    sample = casework.sample_for_audit(scored_df).collect()
    assert_same_rows(casework.sample_for_audit(scored_df.repartition(3)), sample)
    for level, first_id, size in (
        ("NORMAL", 0, 9000),
        ("LOW", 9000, 980),
        ("HIGH", 9980, 20),
    ):
        stratum_sample = [row for row in sample if row.risk_level == level]
        assert sorted(row.draw_no for row in stratum_sample) == list(
            range(1, min(size, 50) + 1)
        )
        assert {(row.level_size, row.weight) for row in stratum_sample} == {
            (size, size / len(stratum_sample))
        }
        assert (
            0.35
            < np.mean(
                [(int(row.nameOrig[1:]) - first_id) / size for row in stratum_sample]
            )
            < 0.65
        )
