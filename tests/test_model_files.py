"""Tests for saving and loading models and rejecting corrupt model files."""

from pathlib import Path

import pytest

from riskgrove.config import ScreeningConfig
from riskgrove.errors import ModelError
from riskgrove.operators.model import train_model
from riskgrove.sources.filesystem import SharedPath
from riskgrove.sources.models import load_model, save_model, save_scaler
from riskgrove.sources.store import Store

FEATURES = ["x", "y"]


@pytest.fixture(scope="module")
def trained(spark):
    df = spark.range(500).selectExpr("id", "hash(id) / 7 AS x", "id % 9 AS y")
    return df, *train_model(df, ScreeningConfig(n_estimators=10), "id", FEATURES)


@pytest.fixture
def saved(spark, trained, tmp_path):
    with Store(spark, tmp_path).publish("model") as version:
        save_model(trained[1], version)
    return version


def test_reloaded_model_produces_identical_grades(trained, saved):
    df, model, graded_df = trained
    reloaded = load_model(saved, FEATURES)
    assert (reloaded.cuts, reloaded.detector.scaler) == (
        model.cuts,
        model.detector.scaler,
    )
    assert sorted(reloaded.grade(df).collect()) == sorted(graded_df.collect())


def test_load_rejects_mismatched_features(saved):
    with pytest.raises(ModelError, match="expects the features"):
        load_model(saved, ["y", "x"])


@pytest.mark.parametrize(
    "lost", ["manifest", "half of the manifest", "trees", "a tree"]
)
def test_load_rejects_incomplete_models(spark, trained, saved, lost):
    manifest = Path(saved.path("model.json")).read_text()
    with saved.store.publish("damaged") as corrupt_version:
        save_scaler(trained[1].detector.scaler, corrupt_version)
        if lost != "manifest":
            SharedPath(spark, corrupt_version.path("model.json")).write_text(
                manifest[:40] if "half" in lost else manifest
            )
        if lost != "trees":
            corrupt_version.write(
                "trees",
                saved.read("trees").filter(
                    "tree_id > 0" if lost == "a tree" else "true"
                ),
            )
    with pytest.raises(ModelError, match="incomplete"):
        load_model(corrupt_version, FEATURES)
