"""Queries that train new models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrove.config import DEFAULTS, ScreeningConfig
from riskgrove.functions import sql
from riskgrove.functions.steps import STEPS_PER_WEEK, week_no
from riskgrove.operators import model, stability
from riskgrove.operators.forest import draw_samples
from riskgrove.operators.profiles import (
    PROFILE_INPUTS,
    customer_profiles,
    receiver_profiles,
    filter_with_sender,
)
from riskgrove.operators.scaling import POPULATION_COLUMN, fit_scaler
from riskgrove.operators.supervised import fit_fraud_probability
from riskgrove.plans.modelling.retraining import screen_week_by_week
from riskgrove.schema import (
    CUSTOMER,
    CUSTOMER_FEATURES,
    KNOWN_TYPES,
    MONEY_COLUMNS,
    RECEIVER,
    RECEIVER_FEATURES,
)
from riskgrove.sources.models import load_model, read_production_detector, save_model
from riskgrove.sources.store import Store
from riskgrove.sources.tables import read_feed, read_history
from riskgrove.workspace import materialize


def _materialize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(customer_profiles(read_history(spark, data_dir)), "profiles")


def forest_sample(
    spark: SparkSession, data_dir: str, config: ScreeningConfig = DEFAULTS
) -> DataFrame:
    """Return the customers sampled to train each isolation tree."""
    customers = materialize(
        filter_with_sender(read_history(spark, data_dir)).select(CUSTOMER).distinct(),
        "customers",
    )
    samples = draw_samples(
        customers.selectExpr("*", f"{customers.count()}L AS {POPULATION_COLUMN}"),
        CUSTOMER,
        config,
    )
    return samples.select(
        "tree_id", "slot", CUSTOMER, F.col(POPULATION_COLUMN).alias("n_customers")
    )


def forest_fit(
    spark: SparkSession, data_dir: str, config: ScreeningConfig = DEFAULTS
) -> DataFrame:
    """Fit an isolation forest on the standardized profiles and return one row per node."""
    profiles = _materialize_profiles(spark, data_dir)
    return model.train_forest(profiles, fit_scaler(profiles, CUSTOMER_FEATURES), config)


def forest_train_predict(
    spark: SparkSession, data_dir: str, config: ScreeningConfig = DEFAULTS
) -> DataFrame:
    """Train a forest on all customers and score them; the prediction is -1 for an anomaly and 1 otherwise."""
    _, graded = model.train_model(
        customer_profiles(read_history(spark, data_dir)), config, keep=[CUSTOMER]
    )
    return graded.selectExpr(
        CUSTOMER, "score", "risk_score", "1 - 2 * is_anomaly AS prediction"
    )


def model_save_and_score_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ScreeningConfig = DEFAULTS,
) -> DataFrame:
    """Train a model on the history and save it, then grade feed customers with the reloaded model and its cutoffs."""
    store = Store.at(spark, output_dir, "models")
    trained, known_df = model.train_model(
        customer_profiles(read_history(spark, data_dir)), config, keep=[CUSTOMER]
    )
    with store.publish("model") as version:
        save_model(trained, version)

    reloaded = load_model(store.latest())
    feed_df = customer_profiles(read_feed(spark, data_dir, PROFILE_INPUTS))
    return reloaded.grade(
        feed_df.join(
            known_df.selectExpr(CUSTOMER, "true AS is_known"), CUSTOMER, "left"
        )
    ).selectExpr(
        CUSTOMER,
        "total_transactions",
        "is_known IS NULL AS is_new_customer",
        "score",
        *(
            f"{sql.number(getattr(reloaded.cuts, name))} AS {name}"
            for name in ("threshold", "low_cut", "high_cut")
        ),
        "risk_score",
        "risk_level",
    )


def weekly_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ScreeningConfig = DEFAULTS,
) -> DataFrame:
    """Score each week with a model trained on the previous week. Reruns resume from the saved models."""
    profiles = customer_profiles(
        read_history(spark, data_dir).select("*", week_no()), by=["week_no"]
    )
    return screen_week_by_week(
        materialize(profiles, "weekly-profiles"),
        Store.at(spark, output_dir, "models"),
        config,
    )


def retrained_model_comparison(
    spark: SparkSession, data_dir: str, config: ScreeningConfig = DEFAULTS
) -> DataFrame:
    """Compare each customer's risk score and level under a retrained model and the production model."""
    profiles = _materialize_profiles(spark, data_dir)
    production = read_production_detector(spark, data_dir)
    retrained = model.train_detector(profiles, config)
    return stability.compare_detectors(
        profiles, production, retrained, config.contamination_rate
    )


def random_state_stability(
    spark: SparkSession, data_dir: str, config: ScreeningConfig = DEFAULTS
) -> DataFrame:
    """Train with five random states to distinguish stable alerts from seed-dependent ones."""
    return stability.compare_random_states(
        _materialize_profiles(spark, data_dir), config=config
    )


def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, config: ScreeningConfig = DEFAULTS
) -> DataFrame:
    """Flag individual transactions whose amount and balances are anomalous for their type."""
    segment = F.when(F.col("type").isin(*KNOWN_TYPES), F.col("type")).otherwise("OTHER")
    transactions = read_history(spark, data_dir).select(
        "row_no", segment.alias("segment"), *MONEY_COLUMNS
    )
    return model.screen_groups(transactions, "segment", "row_no", MONEY_COLUMNS, config)


def receiver_anomaly_scores(
    spark: SparkSession, data_dir: str, config: ScreeningConfig = DEFAULTS
) -> DataFrame:
    """Score receivers the same way as customers to detect collection accounts and money mules."""
    receivers = receiver_profiles(read_history(spark, data_dir))
    _, graded = model.train_model(
        receivers,
        config,
        RECEIVER,
        RECEIVER_FEATURES,
        keep=[RECEIVER, "unique_senders"],
    )
    return graded.drop("is_anomaly")


def supervised_fraud_baseline(
    spark: SparkSession, data_dir: str, last_training_step: int = 3 * STEPS_PER_WEEK
) -> DataFrame:
    """Train on labelled transactions through ``last_training_step`` and predict fraud probability for later ones."""
    history = read_history(spark, data_dir)
    is_training = F.col("step") <= last_training_step
    probability = fit_fraud_probability(history.filter(is_training))
    return history.filter(~is_training).select(
        "row_no", "isFraud", probability.alias("fraud_probability")
    )
