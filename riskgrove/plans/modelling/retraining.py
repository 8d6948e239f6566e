"""Walk-forward retraining: score each period with a model trained on the previous one."""

import logging
from collections.abc import Mapping
from dataclasses import asdict
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.config import DEFAULTS, ScreeningConfig
from riskgrove.operators.grading import find_cutoffs_by_group
from riskgrove.operators.model import RiskModel, score_groups, train_detectors
from riskgrove.operators.scaling import POPULATION_COLUMN, Scaler
from riskgrove.schema import CUSTOMER, CUSTOMER_FEATURES
from riskgrove.sources.models import load_model, save_model
from riskgrove.sources.store import Store
from riskgrove.workspace import local_table, materialize, with_group_values

log = logging.getLogger(__name__)

# Number of weeks processed in the same passes over the data. Limits how many models are broadcast at once.
WEEKS_PER_BATCH = 16
_LINEAGE_FILE = "origin.json"
_SCHEMA = f"""
    week_no int, {CUSTOMER} string, total_transactions bigint, n_training_customers bigint,
    score double, threshold double, is_anomaly int
"""


def _label(week: int) -> str:
    return f"week{week}"


def _weekly_lineage(profiles: DataFrame, config: ScreeningConfig) -> dict[int, dict]:
    """Return each week's model lineage: the config, the customer count and a fingerprint of the week's profiles."""
    fingerprint = F.bit_xor(
        F.xxhash64(CUSTOMER, Scaler.identity(CUSTOMER_FEATURES).vector())
    )
    stats = profiles.groupBy("week_no").agg(F.count("*"), fingerprint).collect()
    return {
        week: {"config": asdict(config), "n_customers": n, "fingerprint": checksum}
        for week, n, checksum in stats
    }


def _train_weekly_models(
    profiles: DataFrame,
    lineage: Mapping[int, dict],
    store: Store,
    config: ScreeningConfig,
) -> dict[int, RiskModel]:
    """Train models for the weeks in ``lineage`` in shared passes, and publish each as a separate version."""
    train_df = profiles.filter(F.col("week_no").isin(*lineage))
    detectors = train_detectors(
        train_df, "week_no", CUSTOMER, CUSTOMER_FEATURES, config
    )
    scored = score_groups(train_df, "week_no", detectors, CUSTOMER_FEATURES).select(
        "week_no", "score"
    )
    cutoffs = find_cutoffs_by_group(
        materialize(scored, "scores"), config.contamination_rate, "week_no"
    )
    models = {week: RiskModel(detectors[week], cutoffs[week]) for week in lineage}
    for week, model in models.items():
        with store.publish(_label(week)) as version:
            save_model(model, version)
            version.write_json(_LINEAGE_FILE, lineage[week])
        log.info("Stored the model of week %d in %s", week, version.folder)
    return models


def _load_or_train(
    profiles: DataFrame,
    lineage: Mapping[int, dict],
    store: Store,
    config: ScreeningConfig,
) -> dict[int, RiskModel]:
    versions = {
        week: version for week in lineage if (version := store.find(_label(week)))
    }
    models = {
        week: load_model(v)
        for week, v in versions.items()
        if v.read_json(_LINEAGE_FILE) == lineage[week]
    }
    if to_train := {
        week: metadata for week, metadata in lineage.items() if week not in models
    }:
        models |= _train_weekly_models(profiles, to_train, store, config)
    return models


def _score_following_weeks(
    profiles: DataFrame, models: Mapping[int, RiskModel]
) -> DataFrame:
    detectors = {week + 1: model.detector for week, model in models.items()}
    thresholds = {week + 1: [model.cuts.threshold] for week, model in models.items()}
    scored = score_groups(profiles, "week_no", detectors, CUSTOMER_FEATURES)
    return with_group_values(
        scored, "week_no", thresholds, "threshold double"
    ).selectExpr(
        "week_no",
        CUSTOMER,
        "total_transactions",
        f"{POPULATION_COLUMN} AS n_training_customers",
        "score",
        "threshold",
        "int(score > threshold) AS is_anomaly",
    )


def screen_week_by_week(
    profiles: DataFrame, model_store: Store, config: ScreeningConfig = DEFAULTS
) -> DataFrame:
    """Score each week's customers with the previous week's saved model, training any missing models.

    A week's model is trained only once the next week has data, so no model is trained on an incomplete week.

    Args:
        profiles: Materialized profiles per customer and ``week_no``.
        model_store: Holds one version per trained week. A week is retrained only if its rows or the config change.
    """
    lineage = _weekly_lineage(profiles, config)
    training_weeks = sorted(week for week in lineage if week + 1 in lineage)
    scored = local_table(model_store.spark, [], _SCHEMA)
    for batch in batched(training_weeks, WEEKS_PER_BATCH):
        models = _load_or_train(
            profiles, {week: lineage[week] for week in batch}, model_store, config
        )
        scored = scored.unionByName(_score_following_weeks(profiles, models))
    return scored
