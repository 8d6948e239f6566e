"""Tests for isolation forest edge cases: extreme values, large forests and retraining after data changes."""

from collections import Counter

import numpy as np
import pytest

from riskgrove.config import ScreeningConfig
from riskgrove.operators import forest
from riskgrove.operators.model import train_detector
from riskgrove.operators.profiles import customer_profiles
from riskgrove.plans.modelling.queries import weekly_retraining
from riskgrove.sources.store import Store
from riskgrove.workspace import materialize
from tests import tables
from tests.tables import make_df, make_txn


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [make_txn(f"C{n}", amount=10 + n / 10) for n in range(99)] + [
        make_txn("huge", amount=1e15)
    ]
    return materialize(customer_profiles(make_df(spark, rows)), "profiles")


@pytest.fixture(scope="module")
def detector(profiles):
    return train_detector(profiles, ScreeningConfig(n_estimators=20))


def test_extreme_outlier_does_not_prevent_splitting_other_customers(detector):
    leaves = [node for node in detector.forest.nodes.to_pylist() if node["cut"] is None]
    assert all(leaf["n_rows"] == 1 or leaf["depth"] == 7 for leaf in leaves)


def test_forest_exceeding_broadcast_limit_is_applied_in_blocks(
    profiles, detector, monkeypatch
):
    def score_and_explain() -> np.ndarray:
        df = profiles.orderBy("nameOrig").select(
            detector.score(), detector.forest.explain(detector.scaler.vector())
        )
        return np.array(
            [
                [score, base, *contributions]
                for score, (base, contributions) in df.collect()
            ]
        )

    expected = score_and_explain()
    monkeypatch.setattr(forest, "NODES_PER_BROADCAST", 300)
    assert len(detector.forest.broadcast()) > 2
    assert score_and_explain() == pytest.approx(expected)


def test_large_forest_gets_full_size_independent_samples(spark):
    df = spark.range(400).selectExpr("id", "400 AS population")
    samples = forest.draw_samples(
        df, "id", ScreeningConfig(n_estimators=2000, max_samples=40)
    ).toArrow()
    assert Counter(samples["tree_id"].to_pylist()) == dict.fromkeys(range(2000), 40)
    membership = np.zeros((2000, 400))
    membership[samples["tree_id"].to_numpy(), samples["id"].to_numpy()] = 1
    assert (membership[1:] * membership[:-1]).sum(axis=1).mean() == pytest.approx(
        40 * 40 / 400, rel=0.05
    )


def test_weekly_model_is_retrained_only_when_data_or_config_changes(spark, tmp_path):
    data_dir = tmp_path / "data"
    model_store = Store(spark, tmp_path / "models")

    def retrain(n_estimators: int) -> tuple[int, int]:
        screened_df = weekly_retraining(
            spark,
            data_dir,
            model_store.root,
            ScreeningConfig(n_estimators=n_estimators),
        )
        return screened_df.first().n_training_customers, model_store.count()

    first_week = [make_txn(f"C{n}", amount=float(n)) for n in range(20)]
    tables.write(data_dir, wallet_txns=[*first_week[:10], make_txn(step=200)])
    assert [retrain(3), retrain(3)] == [(10, 1), (10, 1)]
    tables.write(data_dir, wallet_txns=first_week[10:])
    assert [retrain(3), retrain(4)] == [(20, 2), (20, 3)]
