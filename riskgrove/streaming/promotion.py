"""Retraining, promotion and rollback of the production model while the feed is being scored.

Two jobs share a model registry. ``serve`` is a streaming job that scores customers with the registry's
production model as of the start of each batch. ``evaluate_production_model`` runs on its own schedule: it
measures drift, retrains, and promotes or rolls back by publishing one small record. It never blocks scoring.

Profiles always cover a one-week window, so counts and totals are comparable over time. For scoring, the window
ends at the customer's own latest transaction, so other customers' timestamps, even incorrect ones, cannot shift it.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskgrove.config import DEFAULTS, ScreeningConfig
from riskgrove.functions.steps import STEPS_PER_WEEK, timestamp_to_step
from riskgrove.operators.drift import compute_period_drift
from riskgrove.operators.evaluation import compute_ranking_metrics
from riskgrove.operators.joins import lookup_join, filter_by_keys
from riskgrove.operators.model import (
    Detector,
    RiskModel,
    calibrate,
    score_and_materialize,
    train_detector,
)
from riskgrove.operators.profiles import PROFILE_INPUTS, customer_profiles
from riskgrove.operators.verdicts import current_verdicts
from riskgrove.registers.models import Decision, ModelRegistry
from riskgrove.schema import CUSTOMER, LABEL
from riskgrove.sources.store import Store, Version
from riskgrove.streaming.runner import deduplicate_messages, start
from riskgrove.workspace import materialize


@dataclass(frozen=True)
class PromotionPolicy:
    """Thresholds for retraining, promotion and rollback.

    Attributes:
        max_drift: Retrain when a feature's Kolmogorov-Smirnov distance from the model's baseline exceeds this value.
        margin: A model underperforms another if its ROC AUC on review verdicts is lower by more than this value.
        min_verdicts: Minimum number of customers in each class (confirmed and cleared) required to compare models.
        quorum: Minimum number of senders with messages arriving in or after a step for the current step to advance to it.
        training: Training configuration for new models.
    """

    max_drift: float = 0.05
    margin: float = 0.02
    min_verdicts: int = 3
    quorum: int = 10
    training: ScreeningConfig = DEFAULTS

    def calls_for_retraining(self, drift: float | None) -> bool:
        """Return whether drift was measured and exceeds ``max_drift``."""
        return drift is not None and drift > self.max_drift


DEFAULT_POLICY = PromotionPolicy()


def _union_transactions(history: DataFrame, *ingested_dfs: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.select("step", *PROFILE_INPUTS) for df in (history, *ingested_dfs)),
    )


def _trailing_week(
    end_step: int, history: DataFrame, *ingested_dfs: DataFrame
) -> DataFrame:
    return _union_transactions(history, *ingested_dfs).filter(
        F.col("step").between(end_step - STEPS_PER_WEEK + 1, end_step)
    )


def _trailing_week_per_sender(
    transactions: DataFrame, new_messages: DataFrame
) -> DataFrame:
    """For each sender in ``new_messages``, return the week of transactions ending at their latest transaction.

    No window starts more than a week before the earliest new message, so scans can skip older data.
    """
    min_step = new_messages.agg(F.min("step")).first()[0] or 0
    recent_df = filter_by_keys(
        transactions.filter(F.col("step") > min_step - STEPS_PER_WEEK),
        new_messages,
        [CUSTOMER],
    )
    recent_df = materialize(recent_df, "recent")
    latest_steps = recent_df.groupBy(CUSTOMER).agg(F.max("step").alias("latest_step"))
    joined_df = lookup_join(
        recent_df, latest_steps, [CUSTOMER], spread_by=", ".join(PROFILE_INPUTS)
    )
    return joined_df.filter(f"step > latest_step - {STEPS_PER_WEEK}")


def _current_step(
    ingested_df: DataFrame, last_decision: Decision, policy: PromotionPolicy
) -> int:
    new_messages = ingested_df.filter(F.col("arrival_step") > last_decision.as_of_step)
    latest_arrivals = new_messages.groupBy(CUSTOMER).agg(
        F.max("arrival_step").alias("step")
    )
    top_rows = latest_arrivals.orderBy(F.desc("step")).take(policy.quorum)
    return (
        top_rows[-1].step
        if len(top_rows) == policy.quorum
        else last_decision.as_of_step
    )


def initialize_registry(
    registry: ModelRegistry,
    detector: Detector,
    history: DataFrame,
    policy: PromotionPolicy = DEFAULT_POLICY,
) -> None:
    """Initialize an empty registry with an existing detector, calibrated on the last week of history."""
    if registry.standing() is None:
        last_step = history.agg(F.max("step")).first()[0] or 0
        baseline = materialize(
            customer_profiles(_trailing_week(last_step, history)), "baseline"
        )
        model, _ = calibrate(
            detector, baseline, policy.training.contamination_rate, keep=()
        )
        registry.record(Decision(last_step, "INSTALLED", registry.add(model, baseline)))


def serve(
    feed: DataFrame,
    history: DataFrame,
    registry: ModelRegistry,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append each feed batch to ``transactions`` and upsert its senders' scores into ``risk`` with the model version.

    A message with a null step falls back to its arrival time.
    """
    arrival_step = timestamp_to_step("received_at")
    step_columns = [
        F.coalesce("step", arrival_step).alias("step"),
        arrival_step.alias("arrival_step"),
    ]
    messages = feed.select("txn_id", *step_columns, *PROFILE_INPUTS)

    def write_batch(batch_df: DataFrame, version: Version) -> None:
        last_decision = registry.standing()
        new_messages = version.append("transactions", batch_df)
        transactions = _union_transactions(
            history, store.appended("transactions", new_messages.schema), new_messages
        )
        profiles = customer_profiles(
            _trailing_week_per_sender(transactions, new_messages)
        )
        scored_df = registry.model(last_decision.model_in_service).grade(profiles)
        risk_df = scored_df.selectExpr(
            CUSTOMER,
            "risk_score",
            "risk_level",
            f"{last_decision.model_in_service} AS model",
        )
        version.upsert("risk", risk_df, [CUSTOMER])

    return start(deduplicate_messages(messages), store, write_batch, every=every)


def _max_feature_drift(
    baseline: DataFrame, profiles: DataFrame
) -> tuple[float | None, str | None]:
    combined_df = baseline.selectExpr("*", "0 AS period").unionByName(
        profiles.selectExpr("*", "1 AS period")
    )
    max_drift_row = (
        compute_period_drift(combined_df, "period")
        .agg(F.max(F.struct("ks_distance", "feature")))
        .first()[0]
    )
    return tuple(max_drift_row) if max_drift_row else (None, None)


def _with_verdicts(
    profiles: DataFrame, reviews: DataFrame, as_of_step: int
) -> DataFrame:
    """Return the profiles of customers whose case was resolved by the end of ``as_of_step``, labelled by verdict."""
    known_reviews = reviews.filter(
        F.isnull("reviewed_at") | (timestamp_to_step("reviewed_at") <= as_of_step)
    )
    resolved_cases = current_verdicts(known_reviews).filter("verdict != 'OPEN'")
    return profiles.join(
        resolved_cases.selectExpr(CUSTOMER, f"int(verdict = 'FRAUD') AS {LABEL}"),
        CUSTOMER,
    )


def _auc(model: RiskModel, labelled_df: DataFrame) -> float:
    return (
        compute_ranking_metrics(
            score_and_materialize(model.detector, labelled_df, keep=[LABEL])
        )
        .first()
        .roc_auc
    )


def _compare_models(
    registry: ModelRegistry,
    decision: Decision,
    profiles: DataFrame,
    labelled_df: DataFrame,
    policy: PromotionPolicy,
) -> Decision:
    """Compare the production model with its predecessor and, if drift exceeds the threshold, with a new challenger."""
    decision = replace(
        decision,
        incumbent_auc=_auc(registry.model(decision.model_in_service), labelled_df),
    )
    if (fallback := decision.fallback_model) is not None:
        decision = replace(
            decision,
            rival_model=fallback,
            rival_auc=_auc(registry.model(fallback), labelled_df),
        )
        if decision.incumbent_auc < decision.rival_auc - policy.margin:
            return replace(
                decision,
                action="ROLLED_BACK",
                model_in_service=fallback,
                fallback_model=None,
            )
    if not policy.calls_for_retraining(decision.max_drift):
        return decision

    detector = train_detector(profiles, policy.training)
    challenger, _ = calibrate(
        detector, profiles, policy.training.contamination_rate, keep=()
    )
    comparison = replace(
        decision,
        rival_model=registry.add(challenger, profiles),
        rival_auc=_auc(challenger, labelled_df),
    )
    if comparison.rival_auc < comparison.incumbent_auc - policy.margin:
        return replace(comparison, action="REJECTED")
    return replace(
        comparison,
        action="PROMOTED",
        model_in_service=comparison.rival_model,
        fallback_model=decision.model_in_service,
    )


def evaluate_production_model(
    registry: ModelRegistry,
    history: DataFrame,
    ingested_df: DataFrame,
    reviews: DataFrame,
    policy: PromotionPolicy = DEFAULT_POLICY,
) -> Decision:
    """Decide and record which model to serve, based on the trailing week and the verdicts known by its end.

    Args:
        ingested_df: The ``transactions`` that ``serve`` has written so far.
    """
    last_decision = registry.standing()
    as_of_step = _current_step(ingested_df, last_decision, policy)
    profiles = materialize(
        customer_profiles(_trailing_week(as_of_step, history, ingested_df)), "profiles"
    )
    drift, feature = _max_feature_drift(
        registry.baseline(last_decision.model_in_service), profiles
    )
    labelled_df = materialize(_with_verdicts(profiles, reviews, as_of_step), "judged")
    n_verdicts, n_confirmed = labelled_df.selectExpr(
        "count(*)", f"count_if({LABEL} = 1)"
    ).first()

    decision = Decision(
        as_of_step,
        "KEPT",
        last_decision.model_in_service,
        last_decision.fallback_model,
        drift,
        feature,
        n_verdicts,
    )
    if min(n_confirmed, n_verdicts - n_confirmed) >= max(policy.min_verdicts, 1):
        decision = _compare_models(registry, decision, profiles, labelled_df, policy)
    elif policy.calls_for_retraining(drift):
        decision = replace(decision, action="DEFERRED")
    return registry.record(decision)
