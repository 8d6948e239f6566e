"""Sketch-based approximate queries."""

from pyspark.sql import DataFrame, SparkSession

from riskgrove.operators import sketches
from riskgrove.operators.profiles import customer_profiles
from riskgrove.plans.in_service import scored_history
from riskgrove.schema import CUSTOMER
from riskgrove.sources.store import Store
from riskgrove.sources.tables import FEED, read_history, read_table


def approx_contamination_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag roughly the top 1% of scores using a single-pass approximate threshold."""
    return sketches.flag_by_approximate_threshold(
        scored_history(spark, data_dir, [CUSTOMER])
    )


def approx_unique_destinations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct receivers per customer across the history and feed. Only the first run reads the history."""
    store = Store.at(spark, output_dir, "destinations")
    if not store.versions():
        store.replace(
            "sketches", sketches.destination_sketches(read_history(spark, data_dir))
        )
    merged = sketches.update_destination_sketches(
        store.latest().read("sketches"), read_table(spark, data_dir, FEED)
    )
    return sketches.estimate_destinations(store.replace("sketches", merged))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of every customer feature as a baseline for normal behaviour."""
    return sketches.feature_percentiles(
        customer_profiles(read_history(spark, data_dir))
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the senders and receivers that dominate transaction volume and skew feature scaling."""
    return sketches.find_heavy_hitters(read_history(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active customers for alert capacity planning."""
    return sketches.active_customers_by_day(read_history(spark, data_dir))
