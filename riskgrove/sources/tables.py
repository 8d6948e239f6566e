"""The service's Parquet tables, stored as ``<name>.parquet`` in a single data directory."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from riskgrove.errors import MissingColumnsError
from riskgrove.schema import FEED_COLUMNS, REQUIRED_COLUMNS
from riskgrove.sources.filesystem import SharedPath
from riskgrove.sources.store import Store

log = logging.getLogger(__name__)

HISTORY = "wallet_txns"
FEED = "txn_feed"
FILES = "txn_files"
FILE_LINES = "txn_file_lines"
REVIEWS = "case_reviews"
RUN_CONFIGS = "run_configs"
FOREST = "saved_forest"

RUN_SETTINGS = (
    "contamination_rate",
    "n_estimators",
    "random_state",
    "n_rows_to_load",
    "min_transactions_per_customer",
)
_REQUIRED_COLUMNS_BY_TABLE = {
    HISTORY: REQUIRED_COLUMNS,
    FEED: tuple(FEED_COLUMNS),
    FILES: ("file_id", "file_name", "header_line"),
    FILE_LINES: ("line_id", "file_id", "line_text"),
    REVIEWS: ("review_id", "nameOrig", "reviewed_at", "verdict", "note"),
    RUN_CONFIGS: ("config_id", *RUN_SETTINGS),
    FOREST: ("tree_id", "node_no", "depth", "n_rows", "feature_index", "cut"),
}


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Return ``df``, raising ``MissingColumnsError`` if a required column is missing (case-sensitive)."""
    present = set(df.columns)
    if missing := [name for name in required if name not in present]:
        raise MissingColumnsError(source, missing)
    return df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, raising ``FileNotFoundError`` if it does not exist."""
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"Table not found: {path}")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the service's tables, failing fast if the table or a required column is missing."""
    path = f"{data_dir}/{table}.parquet"
    return require_columns(
        read_parquet(spark, path), _REQUIRED_COLUMNS_BY_TABLE[table], path
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical transactions."""
    return read_table(spark, data_dir, HISTORY)


def read_feed(spark: SparkSession, data_dir: str, columns: Iterable[str]) -> DataFrame:
    """Read ``txn_id`` and ``columns`` from the feed, deduplicated. Redelivered messages are exact duplicates."""
    return read_table(spark, data_dir, FEED).select("txn_id", *columns).distinct()


def read_run_configs(spark: SparkSession, data_dir: str) -> list[Row]:
    """Collect the manually edited screening run configs. Each row represents a full Spark job, so the table is small."""
    return (
        read_table(spark, data_dir, RUN_CONFIGS)
        .select("config_id", *RUN_SETTINGS)
        .collect()
    )


def replace_table(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a stored table with ``df`` and register it as the temp view ``name``.

    Use ``attach_tables`` to register it again in a later session.
    """
    stored_df = store.replace(name, df)
    stored_df.createOrReplaceTempView(name)
    log.info("Table %s now holds %d rows", name, stored_df.count())
    return stored_df


def replace_tables(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite several tables atomically, so readers never see a mix of old and new tables."""
    with store.publish(",".join(tables)) as version:
        for name, df in tables.items():
            version.write(name, df)


def attach_tables(store: Store) -> list[str]:
    """Register the latest version of each table replaced in ``store`` as a temp view and return the view names."""
    latest_versions = {
        name: version
        for version in store.versions()
        for name in version.label.split(",")
    }
    tables = {
        name: version.read(name)
        for name, version in latest_versions.items()
        if version.has(name)
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
