"""Evaluation queries for the production model."""

from pyspark.sql import DataFrame, SparkSession

from riskgrove.operators import evaluation
from riskgrove.operators.profiles import customer_labels, customer_profiles
from riskgrove.operators.stability import compare_forest_sizes
from riskgrove.operators.verdicts import current_verdicts
from riskgrove.plans.in_service import graded_history, scored_history
from riskgrove.schema import CUSTOMER, LABEL
from riskgrove.sources.models import read_production_detector
from riskgrove.sources.tables import REVIEWS, read_history, read_table


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer's anomaly flag to their fraud label to identify false positives and false negatives."""
    flags = graded_history(spark, data_dir, [CUSTOMER]).select(CUSTOMER, "is_anomaly")
    return evaluation.with_outcomes(
        flags, customer_labels(read_history(spark, data_dir).filter("isFraud = 1"))
    )


def alert_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of alerted customers who are labelled as fraudulent."""
    return evaluation.compute_alert_precision(graded_history(spark, data_dir, [LABEL]))


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at k over the ranked alerts."""
    return evaluation.compute_precision_curve(
        graded_history(spark, data_dir, [CUSTOMER, LABEL])
    )


def review_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision at k from investigator verdicts, which serve as proxy labels in production."""
    verdicts = current_verdicts(read_table(spark, data_dir, REVIEWS))
    return evaluation.compute_verdict_precision_curve(
        graded_history(spark, data_dir, [CUSTOMER]), verdicts
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent ranking metrics from all customers' scores and labels."""
    return evaluation.compute_ranking_metrics(scored_history(spark, data_dir, [LABEL]))


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert volume, precision and recall for contamination rates from 0.1% to 2%."""
    return evaluation.sweep_contamination(scored_history(spark, data_dir, [LABEL]))


def forest_size_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare smaller forests with the full forest to show how many trees are needed."""
    profiles = customer_profiles(read_history(spark, data_dir))
    return compare_forest_sizes(profiles, read_production_detector(spark, data_dir))
