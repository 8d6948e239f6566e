"""End-to-end model training and scoring for any key column and list of numeric features."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrove.config import DEFAULTS, ScreeningConfig
from riskgrove.errors import ModelError
from riskgrove.operators.forest import Forest, train_trees, score_by_group
from riskgrove.operators.grading import (
    RiskCutoffs,
    find_cutoffs,
    find_thresholds,
    grade,
)
from riskgrove.operators.scaling import (
    POPULATION_COLUMN,
    VECTOR_COLUMN,
    Scaler,
    fit_scaler,
    fit_scalers,
    with_group_vectors,
)
from riskgrove.schema import CUSTOMER, CUSTOMER_FEATURES
from riskgrove.workspace import materialize, with_group_values


@dataclass(frozen=True)
class Detector:
    """A fitted scaler and the isolation forest trained on its output."""

    scaler: Scaler
    forest: Forest

    def __post_init__(self):
        max_index = pc.max(self.forest.nodes["feature_index"]).as_py() or 0
        if max_index >= len(self.scaler.features):
            raise ModelError(
                f"The forest splits on feature {max_index}, but there are {len(self.scaler.features)}."
            )

    def score(self) -> Column:
        """Compute the isolation score from the scaler's feature columns."""
        return self.forest.score(self.scaler.vector())


@dataclass(frozen=True)
class RiskModel:
    """A detector and its cutoffs, used to grade new rows consistently with the training data."""

    detector: Detector
    cuts: RiskCutoffs

    def grade(self, profiles: DataFrame) -> DataFrame:
        """Add ``score``, ``is_anomaly``, ``risk_score`` and ``risk_level``. Each row is graded independently."""
        return grade(profiles.withColumn("score", self.detector.score()), self.cuts)


def train_forest(
    profiles: DataFrame,
    scaler: Scaler,
    config: ScreeningConfig = DEFAULTS,
    key: str = CUSTOMER,
) -> DataFrame:
    """Train a forest on the standardised profiles that ``scaler`` was fitted on, and return its nodes."""
    rows = profiles.select(
        key,
        F.lit(scaler.n_rows).alias(POPULATION_COLUMN),
        scaler.vector().alias(VECTOR_COLUMN),
    )
    return train_trees(rows, key, config)


def train_detector(
    profiles: DataFrame,
    config: ScreeningConfig = DEFAULTS,
    key: str = CUSTOMER,
    features: Sequence[str] = CUSTOMER_FEATURES,
) -> Detector:
    """Fit the scaler and forest in two passes over materialized profiles."""
    scaler = fit_scaler(profiles, features)
    return Detector(
        scaler, Forest.from_frame(train_forest(profiles, scaler, config, key))
    )


def score_and_materialize(
    detector: Detector, profiles: DataFrame, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Materialize ``score`` and the ``keep`` columns, so cutoffs, flags and reports reuse one scoring pass."""
    return materialize(
        profiles.select(*keep, detector.score().alias("score")), "scores"
    )


def calibrate(
    detector: Detector,
    profiles: DataFrame,
    contamination_rate: float = DEFAULTS.contamination_rate,
    keep: Sequence[str] = ("*",),
) -> tuple[RiskModel, DataFrame]:
    """Calibrate a detector's cutoffs on ``profiles`` and return the model and the graded profiles."""
    scored = score_and_materialize(detector, profiles, keep)
    cutoffs = find_cutoffs(scored, contamination_rate)
    return RiskModel(detector, cutoffs), grade(scored, cutoffs)


def train_model(
    profiles: DataFrame,
    config: ScreeningConfig = DEFAULTS,
    key: str = CUSTOMER,
    features: Sequence[str] = CUSTOMER_FEATURES,
    keep: Sequence[str] = ("*",),
) -> tuple[RiskModel, DataFrame]:
    """Train a model on the profiles and grade them. Non-feature columns, such as labels, are only passed through."""
    profiles = materialize(profiles, "profiles")
    return calibrate(
        train_detector(profiles, config, key, features),
        profiles,
        config.contamination_rate,
        keep,
    )


def train_detectors(
    df: DataFrame,
    by: str,
    key: str,
    features: Sequence[str],
    config: ScreeningConfig = DEFAULTS,
) -> dict[Hashable, Detector]:
    """Train one detector per group in two shared passes. Intended for a few groups of any size."""
    scalers = fit_scalers(df, features, by)
    nodes = train_trees(
        with_group_vectors(df, scalers, by, features), key, config, [by]
    ).toArrow()
    forests = {
        group: Forest.of(nodes.filter(pc.field(by) == group)) for group in scalers
    }
    return {
        group: Detector(scaler, forests[group]) for group, scaler in scalers.items()
    }


def score_groups(
    df: DataFrame,
    by: str,
    detectors: Mapping[Hashable, Detector],
    features: Sequence[str],
) -> DataFrame:
    """Add each row's ``score`` from its group's detector, and the group's training row count as ``population``."""
    scalers = {group: detector.scaler for group, detector in detectors.items()}
    forests = {group: detector.forest for group, detector in detectors.items()}
    vectors = with_group_vectors(df, scalers, by, features)
    return vectors.withColumn(
        "score", score_by_group(forests, F.col(by), F.col(VECTOR_COLUMN))
    ).drop(VECTOR_COLUMN)


def screen_groups(
    df: DataFrame,
    by: str,
    key: str,
    features: Sequence[str],
    config: ScreeningConfig = DEFAULTS,
) -> DataFrame:
    """Flag anomalies within each group without shuffling the full input."""
    detectors = train_detectors(df, by, key, features, config)
    scored = materialize(
        score_groups(df, by, detectors, features).select(key, by, "score"), "scores"
    )
    thresholds = {
        group: [value]
        for group, value in find_thresholds(
            scored, config.contamination_rate, by
        ).items()
    }
    return with_group_values(scored, by, thresholds, "threshold double").selectExpr(
        key,
        by,
        "score",
        "score - threshold AS risk_score",
        "int(score > threshold) AS is_anomaly",
    )
