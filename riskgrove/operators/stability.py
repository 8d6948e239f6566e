"""Sensitivity of results to forest size, random state and retraining."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from riskgrove.config import DEFAULTS, ScreeningConfig
from riskgrove.functions import sql
from riskgrove.operators.forest import Forest
from riskgrove.operators.grading import (
    RiskCutoffs,
    find_cutoffs_by_group,
    find_thresholds,
    grade,
)
from riskgrove.operators.model import Detector, train_forest
from riskgrove.operators.scaling import fit_scaler
from riskgrove.operators.tallies import aggregate_rows
from riskgrove.schema import CUSTOMER, CUSTOMER_FEATURES, RISK_LEVELS
from riskgrove.session import run_concurrently
from riskgrove.workspace import materialize


def _score_with_detectors(
    profiles: DataFrame, detectors: Mapping[str, Detector], keep: Sequence[str]
) -> DataFrame:
    """Materialize one score column per detector in a single pass, so they can be compared without a join."""
    scores = (detector.score().alias(name) for name, detector in detectors.items())
    return materialize(profiles.select(*keep, *scores), "scores")


def _unpivot_scores(scored: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    return scored.unpivot([], list(score_cols), "model", "score")


def _anomaly_conditions(
    scored: DataFrame, score_cols: Sequence[str], contamination_rate: float
) -> dict[str, str]:
    """Map each score column to a SQL predicate that tests whether it exceeds its own threshold."""
    thresholds = find_thresholds(
        _unpivot_scores(scored, score_cols), contamination_rate, by="model"
    )
    return {name: f"{name} > {sql.number(thresholds.get(name))}" for name in score_cols}


def compare_forest_sizes(
    profiles: DataFrame,
    detector: Detector,
    sizes: Sequence[int] = (25, 50, 100),
    contamination_rate: float = DEFAULTS.contamination_rate,
) -> DataFrame:
    """Compare the alerts and scores of the first N trees with those of the full forest, for each N in ``sizes``."""
    truncated = {
        f"first_{n}": replace(detector, forest=detector.forest.first_trees(n))
        for n in sizes
    }
    scored = _score_with_detectors(profiles, {**truncated, "whole": detector}, keep=())
    is_flagged = _anomaly_conditions(scored, scored.columns, contamination_rate)
    row_specs = (
        {
            "n_trees": f"{n_trees:d}",
            "n_alerts": f"count_if({is_flagged[name]})",
            "n_shared_alerts": f"count_if({is_flagged[name]} AND {is_flagged['whole']})",
            "mean_score_gap": f"avg(abs({name} - whole))",
            "max_score_gap": f"max(abs({name} - whole))",
        }
        for n_trees, name in zip(sizes, truncated, strict=True)
    )
    return aggregate_rows(scored, row_specs)


def compare_random_states(
    profiles: DataFrame, n_forests: int = 5, config: ScreeningConfig = DEFAULTS
) -> DataFrame:
    """Return each customer's min, mean and max score and flag count across forests with consecutive random states."""
    scaler = fit_scaler(profiles, CUSTOMER_FEATURES)

    def train(seed_offset: int) -> Detector:
        nodes = train_forest(
            profiles,
            scaler,
            replace(config, random_state=config.random_state + seed_offset),
        )
        return Detector(scaler, Forest.from_frame(nodes))

    score_cols = [f"score_{offset}" for offset in range(n_forests)]
    detectors = run_concurrently(
        profiles.sparkSession, (partial(train, offset) for offset in range(n_forests))
    )
    scored = _score_with_detectors(
        profiles, dict(zip(score_cols, detectors, strict=True)), keep=[CUSTOMER]
    )
    is_flagged = _anomaly_conditions(scored, score_cols, config.contamination_rate)
    return scored.selectExpr(
        CUSTOMER,
        f"array_min({sql.array(score_cols)}) AS min_score",
        f"{sql.total(score_cols)} / {n_forests} AS mean_score",
        f"array_max({sql.array(score_cols)}) AS max_score",
        f"{sql.count_true(is_flagged.values())} AS n_flags",
    )


def compare_detectors(
    profiles: DataFrame,
    saved: Detector,
    new: Detector,
    contamination_rate: float = DEFAULTS.contamination_rate,
) -> DataFrame:
    """Compare each customer's risk score and level under two detectors, each using its own cutoffs."""
    detectors = {"saved": saved, "new": new}
    comparison = _score_with_detectors(profiles, detectors, keep=[CUSTOMER])
    cutoffs = find_cutoffs_by_group(
        _unpivot_scores(comparison, list(detectors)), contamination_rate, by="model"
    )
    for name in detectors:
        graded = grade(comparison, cutoffs.get(name, RiskCutoffs()), score=name).drop(
            name, "is_anomaly"
        )
        comparison = graded.withColumnsRenamed(
            {"risk_score": f"{name}_risk_score", "risk_level": f"{name}_level"}
        )
    levels = sql.text_array(RISK_LEVELS)
    level_change = f"""CASE
        WHEN new_level = saved_level THEN 'SAME'
        WHEN array_position({levels}, new_level) > array_position({levels}, saved_level) THEN 'UP'
        ELSE 'DOWN'
    END"""
    return comparison.selectExpr("*", f"{level_change} AS level_change")
