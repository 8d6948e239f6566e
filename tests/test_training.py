"""Check randomized training against closed-form results, invariants and a much larger independent reference forest."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskgrove.config import ScreeningConfig
from riskgrove.errors import ConfigError
from riskgrove.functions.steps import week_no
from riskgrove.operators.forest import draw_samples
from riskgrove.operators.model import train_model
from riskgrove.operators.profiles import customer_profiles
from riskgrove.plans.modelling import queries, retraining
from riskgrove.plans.profiling.queries import customer_features, receiver_features
from riskgrove.schema import (
    CUSTOMER_FEATURES,
    KNOWN_TYPES,
    MONEY_COLUMNS,
    RECEIVER_FEATURES,
    RISK_LEVELS,
)
from riskgrove.sources.store import Store
from riskgrove.sources.tables import FEED, read_history, read_table
from riskgrove.workspace import local_table
from tests import tables
from tests.compare import assert_same_rows, sql_rows
from tests.plain_forest import (
    assert_near_asymptotic_scores,
    group_nodes_by_tree,
    clean_feature_matrix,
    assign_risk_levels,
)


def collect_sorted(df):
    return df.orderBy(df.columns[0]).collect()


@pytest.fixture(scope="module")
def matrix(spark, medium_dir):
    return clean_feature_matrix(
        collect_sorted(customer_features(spark, medium_dir)), CUSTOMER_FEATURES
    )


@pytest.fixture(scope="module")
def predictions(spark, medium_dir):
    return collect_sorted(queries.forest_train_predict(spark, medium_dir))


@pytest.mark.parametrize(
    "settings",
    [{"contamination_rate": rate} for rate in (0, 0.51, math.nan)]
    + [{"n_estimators": 0}, {"max_samples": 0}],
)
def test_rejects_out_of_range_settings(settings):
    with pytest.raises(ConfigError):
        ScreeningConfig(**settings)


@pytest.mark.parametrize(
    "values, scores, levels",
    [
        ([3], [0.5], ["NORMAL"]),
        ([3, 3, 3], [0.5] * 3, ["NORMAL"] * 3),
        ([1, 2], [0.5] * 2, ["NORMAL"] * 2),
        ([0, 0, 0, 10], [0.437660] * 3 + [0.687744], ["NORMAL"] * 3 + ["HIGH"]),
    ],
)
def test_scores_match_seed_independent_closed_form(spark, values, scores, levels):
    df = local_table(
        spark,
        [(key, value, 4) for key, value in enumerate(values)],
        "id int, x int, constant int",
    )
    _, scored_df = train_model(
        df, ScreeningConfig(n_estimators=7, random_state=-5), "id", ["x", "constant"]
    )
    assert [row.score for row in collect_sorted(scored_df)] == pytest.approx(
        scores, abs=1e-6
    )
    assert [row.risk_level for row in collect_sorted(scored_df)] == levels


def test_every_tree_has_its_own_uniform_sample(spark, medium_dir):
    txn_counts = Counter(
        row["nameOrig"]
        for row in tables.read(medium_dir, "wallet_txns")
        if row["nameOrig"] is not None
    )
    sampled_rows = queries.forest_sample(spark, medium_dir).collect()
    samples = defaultdict(dict)
    for row in sampled_rows:
        samples[row.tree_id][row.nameOrig] = row.slot
    assert {row.n_customers for row in sampled_rows} == {len(txn_counts)}
    assert (
        sorted(samples) == list(range(200))
        and len(set(map(frozenset, samples.values()))) == 200
    )
    assert all(
        sorted(slots.values()) == list(range(1, 257)) for slots in samples.values()
    )
    median_name = sorted(txn_counts)[len(txn_counts) // 2]
    for predicate in (
        lambda name: txn_counts[name] <= 1,
        lambda name: txn_counts[name] <= 5,
        lambda name: name < median_name,
    ):
        population_share = np.mean([predicate(name) for name in txn_counts])
        assert np.mean(
            [predicate(row.nameOrig) for row in sampled_rows]
        ) == pytest.approx(population_share, abs=0.01)


def test_sampling_is_uniform_for_large_population(spark):
    population_df = spark.range(3_000_000).selectExpr("id", "3000000 AS population")
    sampled_rows = draw_samples(
        population_df, "id", ScreeningConfig(n_estimators=40)
    ).collect()
    assert Counter(row.tree_id for row in sampled_rows) == dict.fromkeys(range(40), 256)
    assert np.quantile(
        [row.id / 3e6 for row in sampled_rows], [0.1, 0.5, 0.9]
    ) == pytest.approx([0.1, 0.5, 0.9], abs=0.03)


def test_fitted_trees_have_valid_structure(spark, awkward_dir):
    forest = group_nodes_by_tree(
        [row.asDict() for row in queries.forest_fit(spark, awkward_dir).collect()]
    )
    assert len(forest) == 200
    for tree in forest:
        assert tree[1]["n_rows"] == 256
        for node_no, node in tree.items():
            assert node["depth"] == node_no.bit_length() - 1 <= 8 and node["n_rows"] > 0
            if node["feature_index"] is None:
                assert (
                    node["cut"] is None
                    and 2 * node_no not in tree
                    and (node["depth"] == 8 or node["n_rows"] == 1)
                )
            else:
                assert (
                    tree[2 * node_no]["n_rows"] + tree[2 * node_no + 1]["n_rows"]
                    == node["n_rows"]
                )


def test_predictions_match_reference_scores_and_contamination_rate(predictions, matrix):
    scores = [row.score for row in predictions]
    assert_near_asymptotic_scores(scores, matrix, matrix)
    assert [row.risk_score for row in predictions] == pytest.approx(
        scores - np.quantile(scores, 0.99), abs=1e-12
    )
    assert all(
        row.prediction == (-1 if row.risk_score > 0 else 1) for row in predictions
    )
    assert sum(row.prediction == -1 for row in predictions) == math.ceil(
        0.01 * (len(scores) - 1)
    )


def test_scores_are_independent_of_row_order_file_layout_and_labels(
    spark, medium_dir, predictions, tmp_path, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "3"})
    rows = [
        row | {"isFraud": 1 - row["isFraud"]}
        for row in reversed(tables.read(medium_dir, "wallet_txns"))
    ]
    for part in range(5):
        tables.write(tmp_path, wallet_txns=rows[part::5])
    assert (
        collect_sorted(queries.forest_train_predict(spark, str(tmp_path)))
        == predictions
    )


def test_saved_model_scores_feed(spark, medium_dir, predictions, matrix):
    scored_rows = collect_sorted(queries.model_save_and_score_feed(spark, medium_dir))
    feed_profiles = collect_sorted(
        customer_profiles(read_table(spark, medium_dir, FEED).distinct())
    )
    known_customers = {row.nameOrig for row in predictions}
    assert [row[:3] for row in scored_rows] == [
        (*row[:2], row.nameOrig not in known_customers) for row in feed_profiles
    ]
    assert_near_asymptotic_scores(
        [row.score for row in scored_rows],
        matrix,
        clean_feature_matrix(feed_profiles, CUSTOMER_FEATURES),
    )
    threshold = np.quantile([row.score for row in predictions], 0.99)
    low, high = np.quantile(
        [row.risk_score for row in predictions if row.risk_score > 0], [0.25, 0.75]
    )
    for row in scored_rows:
        assert (row.threshold, row.low_cut, row.high_cut) == pytest.approx(
            (threshold, low, high)
        )
        assert row.risk_score == pytest.approx(row.score - threshold)
        assert (
            row.risk_level
            == RISK_LEVELS[
                sum([row.risk_score > 0, row.risk_score >= low, row.risk_score >= high])
            ]
        )


def test_compares_retrained_model_with_saved_model(spark, medium_dir, predictions):
    comparison_rows = collect_sorted(
        queries.retrained_model_comparison(spark, medium_dir)
    )
    saved_model_rows = [
        (row[0], *row[-2:]) for row in sql_rows(medium_dir, "scored_customers")
    ]
    assert_same_rows([row[:3] for row in comparison_rows], saved_model_rows)
    assert [row.new_risk_score for row in comparison_rows] == [
        row.risk_score for row in predictions
    ]
    assert [row.new_level for row in comparison_rows] == assign_risk_levels(
        [row.risk_score for row in predictions]
    )
    for row in comparison_rows:
        level_delta = RISK_LEVELS.index(row.new_level) - RISK_LEVELS.index(
            row.saved_level
        )
        assert row.level_change == (
            "UP" if level_delta > 0 else "DOWN" if level_delta < 0 else "SAME"
        )


def test_score_stability_across_five_seeds(spark, medium_dir, predictions, matrix):
    rows = collect_sorted(queries.random_state_stability(spark, medium_dir))
    assert sum(row.n_flags for row in rows) == 5 * math.ceil(0.01 * (len(rows) - 1))
    assert all(
        row.min_score <= baseline.score <= row.max_score
        for row, baseline in zip(rows, predictions, strict=True)
    )
    assert all(row.min_score < row.mean_score < row.max_score for row in rows)
    assert_near_asymptotic_scores([row.mean_score for row in rows], matrix, matrix)


def test_receiver_anomaly_scores(spark, awkward_dir):
    rows = collect_sorted(queries.receiver_anomaly_scores(spark, awkward_dir))
    features = clean_feature_matrix(
        collect_sorted(receiver_features(spark, awkward_dir)), RECEIVER_FEATURES
    )
    assert_near_asymptotic_scores([row.score for row in rows], features, features)
    assert np.quantile([row.risk_score for row in rows], 0.99) == pytest.approx(0)
    assert [row.risk_level for row in rows] == assign_risk_levels(
        [row.risk_score for row in rows]
    )


def test_transactions_are_scored_per_type(spark, awkward_dir, tmp_path):
    history = tables.read(awkward_dir, "wallet_txns")
    scored_by_row_no = {
        row.row_no: row
        for row in queries.transaction_anomaly_scores(spark, awkward_dir).collect()
    }
    assert len(scored_by_row_no) == len(history)
    for segment in (*KNOWN_TYPES, "OTHER"):
        segment_txns = [
            row
            for row in history
            if (row["type"] if row["type"] in KNOWN_TYPES else "OTHER") == segment
        ]
        scored_rows = [scored_by_row_no[row["row_no"]] for row in segment_txns]
        assert_near_asymptotic_scores(
            [row.score for row in scored_rows],
            clean_feature_matrix(segment_txns, MONEY_COLUMNS),
            clean_feature_matrix(segment_txns, MONEY_COLUMNS),
        )
        assert np.quantile(
            [row.risk_score for row in scored_rows], 0.99
        ) == pytest.approx(0)
        assert all(
            (row.segment, row.is_anomaly) == (segment, row.risk_score > 0)
            for row in scored_rows
        )
    assert_same_rows(
        queries.transaction_anomaly_scores(
            spark, tables.write(tmp_path, wallet_txns=segment_txns)
        ),
        scored_rows,
    )


def test_each_week_is_scored_with_previous_week_model(spark, awkward_dir):
    weekly_profiles = collect_sorted(
        customer_profiles(
            read_history(spark, awkward_dir).select("*", week_no()), by=["week_no"]
        )
    )
    scored_rows = (
        queries.weekly_retraining(spark, awkward_dir).orderBy("nameOrig").collect()
    )
    # The fourth week has no transactions, so the fifth has no model.
    assert {row.week_no for row in weekly_profiles} == {1, 2, 3, 5} and {
        row.week_no for row in scored_rows
    } == {2, 3}
    for week in (2, 3):
        training_matrix = clean_feature_matrix(
            [row for row in weekly_profiles if row.week_no == week - 1],
            CUSTOMER_FEATURES,
        )
        scoring_matrix = clean_feature_matrix(
            [row for row in weekly_profiles if row.week_no == week], CUSTOMER_FEATURES
        )
        rows = [row for row in scored_rows if row.week_no == week]
        assert_near_asymptotic_scores(
            [row.score for row in rows], training_matrix, scoring_matrix
        )
        assert {row.n_training_customers for row in rows} == {
            len(training_matrix)
        } and len({row.threshold for row in rows}) == 1
        assert all(row.is_anomaly == (row.score > row.threshold) for row in rows)


def test_weekly_retraining_resumes_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_save_model = retraining.save_model

    def save_and_interrupt_on_week_two(model, version):
        original_save_model(model, version)
        if version.label == "week2":
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(retraining, "save_model", save_and_interrupt_on_week_two)
        queries.weekly_retraining(spark, awkward_dir, str(tmp_path))
    (first_version,) = Store(spark, tmp_path).versions()

    resumed_df = queries.weekly_retraining(spark, awkward_dir, str(tmp_path))
    assert_same_rows(resumed_df, queries.weekly_retraining(spark, awkward_dir))
    versions = Store(spark, tmp_path).versions()
    assert [version.label for version in versions] == ["week1", "week2"] and versions[
        0
    ].folder == first_version.folder
