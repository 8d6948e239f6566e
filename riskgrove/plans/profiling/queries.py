"""Queries that aggregate transactions into profiles and build the feature matrix for training."""

from pyspark.sql import DataFrame, SparkSession

from riskgrove.functions.steps import week_no
from riskgrove.operators import profiles, scaling
from riskgrove.operators.correlation import correlation_matrix, rank_correlated_pairs
from riskgrove.operators.drift import compute_period_drift
from riskgrove.operators.reports import rank_by_volume
from riskgrove.schema import CUSTOMER, CUSTOMER_FEATURES
from riskgrove.sources.models import load_scaler, save_scaler
from riskgrove.sources.store import Store
from riskgrove.sources.tables import read_feed, read_history
from riskgrove.workspace import materialize


def customer_features(
    spark: SparkSession, data_dir: str, min_transactions: int = 1
) -> DataFrame:
    """Aggregate the history into eleven behavioural features per customer."""
    return profiles.customer_profiles(read_history(spark, data_dir), min_transactions)


def customer_features_single_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the profiles of runs that stored amounts as 32-bit floats, and count the amounts affected."""
    return profiles.single_precision_profiles(read_history(spark, data_dir))


def customer_features_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each customer's profile as of the end of every active day, for audits and backtests."""
    return profiles.cumulative_daily_profiles(read_history(spark, data_dir))


def customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers as fraudulent if they sent at least one fraudulent transaction."""
    return profiles.customer_labels(read_history(spark, data_dir))


def active_customers(
    spark: SparkSession, data_dir: str, min_transactions: int = 2
) -> DataFrame:
    """Return customers with at least ``min_transactions`` transactions."""
    return profiles.active_customers(read_history(spark, data_dir), min_transactions)


def eligible_transactions(
    spark: SparkSession, data_dir: str, min_transactions: int = 2
) -> DataFrame:
    """Filter the history to customers with at least ``min_transactions`` transactions."""
    return profiles.eligible_transactions(
        read_history(spark, data_dir), min_transactions
    )


def customers_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by total transaction amount."""
    return rank_by_volume(customer_features(spark, data_dir))


def receiver_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile receiving accounts to help identify collection accounts and money mules."""
    return profiles.receiver_profiles(read_history(spark, data_dir))


def nonfinite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and infinite feature values that are replaced with zero before modelling."""
    return scaling.audit_nonfinite(
        customer_features(spark, data_dir), CUSTOMER_FEATURES
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled features as finite doubles, as the production model expects them."""
    return scaling.clean_features(
        customer_features(spark, data_dir), [CUSTOMER], CUSTOMER_FEATURES
    )


def _stored_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> scaling.Scaler:
    store = Store.at(spark, output_dir, "scaler")
    with store.publish("scaler") as version:
        save_scaler(
            scaling.fit_scaler(customer_features(spark, data_dir), CUSTOMER_FEATURES),
            version,
        )
    return load_scaler(store.latest())


def scaler_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the scaler, and return each feature's mean and scale."""
    return _stored_scaler(spark, data_dir, output_dir).to_frame(spark)


def scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the cleaned customer features to mean 0 and standard deviation 1."""
    features_df = materialize(customer_features(spark, data_dir), "profiles")
    return scaling.fit_scaler(features_df, CUSTOMER_FEATURES).transform(
        features_df, [CUSTOMER]
    )


def scaled_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised matrix's shape and the mean and standard deviation of all its values."""
    return scaling.describe_matrix(scaler_transform(spark, data_dir), CUSTOMER_FEATURES)


def scaler_apply_to_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the feed's customer profiles with the saved scaler fitted on the history."""
    feed_profiles = profiles.customer_profiles(
        read_feed(spark, data_dir, profiles.PROFILE_INPUTS)
    )
    return _stored_scaler(spark, data_dir, output_dir).transform(
        feed_profiles, [CUSTOMER]
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the customer features."""
    return correlation_matrix(customer_features(spark, data_dir))


def correlation_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the unique feature pairs by correlation strength."""
    return rank_correlated_pairs(customer_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each feature's distribution, as a signal for retraining."""
    weekly_profiles = profiles.customer_profiles(
        read_history(spark, data_dir).select("*", week_no()), by=["week_no"]
    )
    return compute_period_drift(
        materialize(weekly_profiles, "weekly-profiles"), "week_no"
    )
