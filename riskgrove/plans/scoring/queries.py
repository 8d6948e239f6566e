"""Queries that score the transaction history with the production model and report the results."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskgrove.config import DEFAULTS
from riskgrove.operators import casework, reports
from riskgrove.operators.dashboard import compute_dashboard_totals
from riskgrove.operators.grading import filter_alerts, risk_sort_order, find_cutoffs
from riskgrove.operators.model import calibrate
from riskgrove.operators.ordering import with_rank
from riskgrove.operators.profiles import customer_profiles, cumulative_daily_profiles
from riskgrove.plans.in_service import graded_history, scored_history
from riskgrove.schema import CUSTOMER, CUSTOMER_FEATURES, RESULT_COLUMNS
from riskgrove.sources import exports
from riskgrove.sources.models import read_production_detector
from riskgrove.sources.store import Store
from riskgrove.sources.tables import read_history

log = logging.getLogger(__name__)


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean path length and isolation score."""
    detector = read_production_detector(spark, data_dir)
    scored = customer_profiles(read_history(spark, data_dir)).withColumn(
        "score", detector.score()
    )
    return scored.select(
        CUSTOMER,
        detector.forest.path_length_of("score").alias("mean_path_length"),
        "score",
    )


def score_cuts(
    spark: SparkSession,
    data_dir: str,
    contamination_rate: float = DEFAULTS.contamination_rate,
) -> DataFrame:
    """Compute the exact score cutoff for alerts and the risk score cutoffs for MEDIUM and HIGH."""
    return find_cutoffs(
        scored_history(spark, data_dir, keep=[]), contamination_rate
    ).to_frame(spark)


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the anomaly flag, risk score and risk level to each customer profile."""
    return graded_history(spark, data_dir, [CUSTOMER, *CUSTOMER_FEATURES]).select(
        *RESULT_COLUMNS
    )


def ranked_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts with their profiles, ranked by review priority."""
    ranked = with_rank(
        filter_alerts(scored_customers(spark, data_dir)),
        risk_sort_order(),
        "alert_rank",
    )
    return ranked.select("alert_rank", *RESULT_COLUMNS)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, the alert count per risk level and the alert rate."""
    return reports.summarize_risk(graded_history(spark, data_dir, keep=[]))


def top_alerts(
    spark: SparkSession, data_dir: str, k: int = reports.TOP_ALERTS
) -> DataFrame:
    """Return the ``k`` highest-risk alerts, with customer names shortened for display."""
    return reports.riskiest_alerts(graded_history(spark, data_dir, [CUSTOMER]), k)


def score_histogram(
    spark: SparkSession, data_dir: str, bins: int = reports.HISTOGRAM_BINS
) -> DataFrame:
    """Compute the risk score histogram for normal and flagged customers."""
    return reports.risk_histogram(graded_history(spark, data_dir, keep=[]), bins)


def frequency_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's transaction count and log volume, marked as normal or flagged."""
    graded = graded_history(
        spark, data_dir, [CUSTOMER, "total_transactions", "total_amount"]
    )
    return reports.frequency_against_volume(graded)


def cashout_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the cash-out ratio for normal and flagged customers."""
    return reports.cashout_box(graded_history(spark, data_dir, ["cashout_ratio"]))


def dashboard_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard table with totals and subtotals by day, type and sender risk level."""
    totals = compute_dashboard_totals(
        read_history(spark, data_dir), graded_history(spark, data_dir, [CUSTOMER])
    )
    return Store.at(spark, output_dir, "dashboard").replace("dashboard", totals)


def alert_evidence(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` largest transactions per alert as evidence for investigators."""
    return casework.get_largest_transactions(
        read_history(spark, data_dir), graded_history(spark, data_dir, [CUSTOMER]), k
    )


def alert_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Shapley contribution to the isolation path length of each alert."""
    detector = read_production_detector(spark, data_dir)
    _, graded = calibrate(detector, customer_profiles(read_history(spark, data_dir)))
    return casework.explain_alerts(graded, detector)


def daily_review_queue(
    spark: SparkSession, data_dir: str, capacity: int = 50
) -> DataFrame:
    """Build a review queue of the highest-risk active customers, limited to ``capacity`` per day."""
    profiles = cumulative_daily_profiles(read_history(spark, data_dir))
    return casework.build_daily_queue(
        profiles, read_production_detector(spark, data_dir), capacity
    )


def review_sample(spark: SparkSession, data_dir: str, per_level: int = 50) -> DataFrame:
    """Draw a reproducible audit sample, stratified by risk level so it also checks for false negatives."""
    return casework.sample_for_audit(
        graded_history(spark, data_dir, [CUSTOMER]), per_level
    )


def _export(
    graded: DataFrame,
    write: Callable[[DataFrame, str], None],
    name: str,
    output_dir: str | None,
) -> DataFrame:
    with Store.at(graded.sparkSession, output_dir, "export").publish(name) as version:
        write(graded, version.path(name))
    path = version.deliver(name)
    log.info("Exported to %s", path)
    return exports.read_export(graded.sparkSession, path, graded.schema)


def export_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``alerts`` CSV export in the output directory, highest risk first, and read it back."""
    return _export(
        scored_customers(spark, data_dir),
        exports.write_alerts,
        exports.ALERTS,
        output_dir,
    )


def export_full_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``full_results`` CSV export of all customers, highest volume first, and read it back."""
    graded = scored_customers(spark, data_dir)
    log.info("Exporting %s", reports.summarize_risk(graded).first().asDict())
    return _export(graded, exports.write_full_results, exports.FULL_RESULTS, output_dir)
