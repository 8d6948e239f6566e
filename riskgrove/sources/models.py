"""Saving and loading scalers and models.

A model is stored as one published version of a store: its trees as a Parquet table, and its feature
order, scaler and risk cutoffs as JSON.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, fields
from json import JSONDecodeError

from pyspark.sql import SparkSession

from riskgrove.config import DEFAULTS
from riskgrove.errors import ModelError
from riskgrove.operators.forest import NODE_SCHEMA, Forest
from riskgrove.operators.grading import RiskCutoffs
from riskgrove.operators.model import Detector, RiskModel
from riskgrove.operators.scaling import Scaler
from riskgrove.schema import CUSTOMER_FEATURES
from riskgrove.sources.store import Version
from riskgrove.sources.tables import FOREST, read_table

_SCALER = "scaler.json"
_MANIFEST = "model.json"
_TREES = "trees"


def _incomplete_model_error(version: Version, reason: str) -> ModelError:
    return ModelError(f"The model in {version.folder} is incomplete: {reason}.")


@contextmanager
def _open_model_json(version: Version, name: str) -> Iterator[dict]:
    """Yield the parsed contents of one of a model's JSON files.

    Raises ``ModelError`` if the file is missing, is corrupt or lacks a field read in the ``with`` block.
    """
    if not version.has(name):
        raise _incomplete_model_error(version, f"{name} is missing")
    try:
        yield version.read_json(name)
    except (JSONDecodeError, KeyError, TypeError) as error:
        raise _incomplete_model_error(
            version, f"{name} is damaged ({error!r})"
        ) from error


def save_scaler(scaler: Scaler, version: Version) -> None:
    """Write a scaler to a version that is being published."""
    version.write_json(_SCALER, asdict(scaler))


def load_scaler(
    version: Version, features: Sequence[str] = CUSTOMER_FEATURES
) -> Scaler:
    """Load a scaler, raising ``ModelError`` if it is corrupt or its feature names or order don't match."""
    with _open_model_json(version, _SCALER) as saved:
        scaler = Scaler(
            tuple(saved["features"]),
            saved["n_rows"],
            tuple(saved["means"]),
            tuple(saved["scales"]),
        )
    if scaler.features != tuple(features):
        raise ModelError(
            f"The model in {version.folder} expects the features {scaler.features}, not {features}."
        )
    if not len(scaler.means) == len(scaler.scales) == len(features):
        raise _incomplete_model_error(version, "a feature lacks its mean or scale")
    return scaler


def save_model(model: RiskModel, version: Version) -> None:
    """Write a model to a version that is being published."""
    forest = model.detector.forest
    save_scaler(model.detector.scaler, version)
    version.write(_TREES, forest.to_frame(version.store.spark))
    manifest = {
        "n_nodes": forest.nodes.num_rows,
        "sample_size": forest.sample_size,
        "cuts": asdict(model.cuts),
    }
    version.write_json(_MANIFEST, manifest)


def load_model(
    version: Version, features: Sequence[str] = CUSTOMER_FEATURES
) -> RiskModel:
    """Load a model, raising ``ModelError`` if it is incomplete or its features don't match."""
    scaler = load_scaler(version, features)
    with _open_model_json(version, _MANIFEST) as manifest:
        n_nodes = manifest["n_nodes"]
        sample_size = manifest["sample_size"]
        cutoffs = RiskCutoffs(
            *(manifest["cuts"][field.name] for field in fields(RiskCutoffs))
        )
    if not version.has(_TREES):
        raise _incomplete_model_error(version, "its trees are missing")
    forest = Forest.from_frame(version.read(_TREES, NODE_SCHEMA), sample_size)
    if forest.nodes.num_rows != n_nodes:
        raise _incomplete_model_error(
            version, f"it has {forest.nodes.num_rows} of {n_nodes} nodes"
        )
    return RiskModel(Detector(scaler, forest), cutoffs)


def read_production_detector(spark: SparkSession, data_dir: str) -> Detector:
    """Load the production forest, whose split thresholds apply to unscaled customer features."""
    forest = Forest.from_frame(
        read_table(spark, data_dir, FOREST), DEFAULTS.max_samples
    )
    return Detector(Scaler.identity(CUSTOMER_FEATURES), forest)
