"""Queries that incrementally update a persisted table and return it.

Streams stop after processing all available data. Each query resumes where it left off when rerun with the
same ``output_dir``, so it can be scheduled; ``riskgrove.streaming`` can also run the streams continuously.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskgrove.operators.model import calibrate
from riskgrove.operators.profiles import PROFILE_INPUTS, customer_profiles
from riskgrove.registers.alerts import AlertRegister
from riskgrove.registers.history import DailyHistory
from riskgrove.registers.models import ModelRegistry
from riskgrove.registers.profiles import ProfileTable
from riskgrove.registers.verdicts import VerdictTable
from riskgrove.schema import CUSTOMER, FEED_COLUMNS
from riskgrove.sources.deliveries import FILE_SCHEMA
from riskgrove.sources.models import load_model, read_production_detector, save_model
from riskgrove.sources.store import Store
from riskgrove.sources.tables import (
    FEED,
    FILE_LINES,
    FILES,
    REVIEWS,
    read_history,
    read_table,
)
from riskgrove.streaming import ingest, monitors, promotion
from riskgrove.streaming.runner import stream_feed, stream_history, stream_table

_HISTORY = "history"


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate CSV files as they arrive, load each valid file exactly once, and return the status of every file."""
    store = Store.at(spark, output_dir, "files")
    files = stream_table(spark, data_dir, FILES, FILE_SCHEMA)
    ingest.ingest_announced_files(
        files, partial(read_table, spark, data_dir, FILE_LINES), store
    ).awaitTermination()
    return ingest.read_file_statuses(store)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate feed messages, flagging late arrivals and quarantining invalid records."""
    store = Store.at(spark, output_dir, "feed")
    ingest.ingest_feed(stream_feed(spark, data_dir), store).awaitTermination()
    payload_cols = (
        name for name in FEED_COLUMNS if name not in ("txn_id", "received_at")
    )
    return (
        store.appended("accepted")
        .union(store.appended("rejected"))
        .select("txn_id", "status", *payload_cols)
    )


def stream_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the eleven features of each customer in the feed as their transactions arrive."""
    store = Store.at(spark, output_dir, "profiles")
    monitors.track_profiles(stream_feed(spark, data_dir), store).awaitTermination()
    return monitors.read_tracked_profiles(store)


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regrade customers as transactions arrive, using the production model and cutoffs calibrated on the history."""
    store = Store.at(spark, output_dir, "risk")
    model_store = store.child("model")
    if not model_store.count():
        profiles = customer_profiles(read_history(spark, data_dir))
        calibrated_model, _ = calibrate(
            read_production_detector(spark, data_dir), profiles, keep=()
        )
        with model_store.publish(_HISTORY) as version:
            save_model(calibrated_model, version)
    feed = stream_feed(spark, data_dir)
    history = stream_history(spark, data_dir)
    monitors.track_risk(
        feed, history, load_model(model_store.latest()), store
    ).awaitTermination()
    return monitors.read_tracked_risk(store)


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor feed volume and source-system flags by hour and transaction type."""
    store = Store.at(spark, output_dir, "volume")
    monitors.track_volume(stream_feed(spark, data_dir), store).awaitTermination()
    return monitors.read_tracked_volume(store)


def history_day_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new feed messages into the history table, rewriting only the daily partitions with new rows."""
    history = DailyHistory(Store.at(spark, output_dir, _HISTORY))
    history.start_from(read_history(spark, data_dir))
    history.merge(read_table(spark, data_dir, FEED))
    return history.read()


def _merged_profiles(spark: SparkSession, data_dir: str, store: Store) -> ProfileTable:
    profiles = ProfileTable(store)
    profiles.start_from(read_history(spark, data_dir))
    profiles.merge(read_table(spark, data_dir, FEED).select("txn_id", *PROFILE_INPUTS))
    return profiles


def feature_table_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new feed messages into the profile table without rescanning historical transactions."""
    return _merged_profiles(
        spark, data_dir, Store.at(spark, output_dir, "profiles")
    ).read()


def alert_register_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new messages, regrade all customers, and record new, regraded and dropped alerts in the register."""
    store = Store.at(spark, output_dir, "register")
    register = AlertRegister(store)
    detector = read_production_detector(spark, data_dir)
    profiles = _merged_profiles(spark, data_dir, store.child("profiles"))
    if not store.count():
        _, graded = calibrate(detector, profiles.of_history(), keep=[CUSTOMER])
        register.merge(graded, _HISTORY)
    if store.latest().label != (
        run_label := f"profiles-{profiles.store.latest().number}"
    ):
        _, graded = calibrate(detector, profiles.read(), keep=[CUSTOMER])
        register.merge(graded, run_label)
    return register.read()


def review_verdict_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert reviews added since the last run into the current verdicts table."""
    verdicts = VerdictTable(Store.at(spark, output_dir, "verdicts"))
    verdicts.merge(read_table(spark, data_dir, REVIEWS))
    return verdicts.read()


def automatic_model_promotion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    policy: promotion.PromotionPolicy = promotion.DEFAULT_POLICY,
) -> DataFrame:
    """Score new feed messages, then keep, replace or roll back the model. Return the full decision log."""
    store = Store.at(spark, output_dir, "promotion")
    registry = ModelRegistry(store.child("registry"))
    history = read_history(spark, data_dir)
    promotion.initialize_registry(
        registry, read_production_detector(spark, data_dir), history, policy
    )
    promotion.serve(
        stream_feed(spark, feed_dir or data_dir), history, registry, store
    ).awaitTermination()
    promotion.evaluate_production_model(
        registry,
        history,
        store.appended("transactions"),
        read_table(spark, data_dir, REVIEWS),
        policy,
    )
    return registry.decisions()
