"""Queries that load delivered files into a transactions table and check its data quality."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrove.operators import quality
from riskgrove.operators.ordering import first_rows_by_size
from riskgrove.operators.profiles import customer_profiles
from riskgrove.session import run_concurrently
from riskgrove.sources import csv_files
from riskgrove.sources.database import DatabaseTable
from riskgrove.sources.deliveries import Delivery
from riskgrove.sources.store import Store
from riskgrove.sources.tables import (
    FILES,
    read_history,
    read_run_configs,
    read_table,
    replace_table,
)
from riskgrove.workspace import local_table

_EXTRACT_SCHEMA = "row_cap bigint, n_rows bigint, last_row_no bigint, max_step int, n_customers bigint, n_fraud bigint"


def dataset_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each expected file arrived and has the required columns, using only the headers."""
    header_checks = csv_files.check_headers(read_table(spark, data_dir, FILES))
    return header_checks.select(
        "file_id", "status", "missing_columns", "has_flag_column"
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every line that prevents its file from loading, with the reason, so the file can be repaired."""
    bad_lines = csv_files.bad_lines(Delivery.from_tables(spark, data_dir))
    return Store.at(spark, output_dir, "quarantine").replace("bad_lines", bad_lines)


def csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered files into typed transactions, rejecting and reporting any file with a malformed line."""
    delivery = Delivery.from_tables(spark, data_dir)
    with Store.at(spark, output_dir, "loads").publish("load") as version:
        return csv_files.load_delivery(delivery, version).drop("line_id")


def transaction_table_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``transactions`` table with the history and read it back with SQL."""
    replace_table(
        Store.at(spark, output_dir, "transactions"),
        "transactions",
        read_history(spark, data_dir),
    )
    return spark.sql("SELECT * FROM transactions")


def database_table_load(
    spark: SparkSession, data_dir: str, table: DatabaseTable | None = None
) -> DataFrame:
    """Overwrite a relational database's transactions table with the history and build customer profiles from it."""
    table = table or DatabaseTable.from_session(spark)
    return customer_profiles(table.replace(read_history(spark, data_dir)))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, fraud rate and columns of the history."""
    return quality.summarize_load(read_history(spark, data_dir))


def row_cap_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an extract of the first N history rows for each configured row cap, and summarize each extract."""
    store = Store.at(spark, output_dir, "extracts")
    row_caps = {
        config.n_rows_to_load or 0 for config in read_run_configs(spark, data_dir)
    }
    extracts = first_rows_by_size(
        read_history(spark, data_dir), [cap for cap in row_caps if cap > 0], ["row_no"]
    )

    def write_and_summarize(cap: int) -> DataFrame:
        extract = store.child(f"first_{cap}").replace("transactions", extracts[cap])
        max_aggs = F.max("row_no").alias("last_row_no"), F.max("step").alias("max_step")
        return extract.agg(
            F.lit(cap).alias("row_cap"), *max_aggs, *quality.load_metric_aggregates()
        )

    summaries = run_concurrently(
        spark, (partial(write_and_summarize, cap) for cap in extracts)
    )
    return reduce(
        DataFrame.unionByName, summaries, local_table(spark, [], _EXTRACT_SCHEMA)
    )


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, non-finite, negative and distinct values in each column of the history."""
    return quality.profile_columns(read_history(spark, data_dir))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions, which inflate their senders' profiles."""
    return quality.find_duplicates(read_history(spark, data_dir))
