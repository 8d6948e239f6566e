"""End-to-end screening runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskgrove.config import DEFAULTS, ScreeningConfig
from riskgrove.operators.grading import with_alert_rank
from riskgrove.plans.screening.audit import screen_with_audit_log
from riskgrove.plans.screening.configured import screen_per_configuration
from riskgrove.plans.screening.job import screen_files, screen_table
from riskgrove.registers.runs import RUN_METRICS
from riskgrove.schema import LABEL, RESULT_COLUMNS
from riskgrove.sources.deliveries import Delivery
from riskgrove.sources.store import Store
from riskgrove.sources.tables import read_history, read_run_configs


def screening_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ScreeningConfig = DEFAULTS,
) -> DataFrame:
    """Run the full job on delivered CSV files, publish the reports and both exports, and return graded customers."""
    result = screen_files(
        Delivery.from_tables(spark, data_dir),
        Store.at(spark, output_dir, "screening"),
        config,
    )
    return result.graded.select(*RESULT_COLUMNS)


def screening_run_record(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ScreeningConfig = DEFAULTS,
) -> DataFrame:
    """Run the full job on delivered CSV files, record it in the audit log, and return the logged metrics."""
    output = Store.at(spark, output_dir, "screening")
    return screen_with_audit_log(
        partial(Delivery.from_tables, spark, data_dir), output, config
    ).select(*RUN_METRICS)


def screening_run_stored_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ScreeningConfig = DEFAULTS,
) -> DataFrame:
    """Screen the history with a new model, export the results, and return them with alert ranks and fraud labels."""
    output = Store.at(spark, output_dir, "screening")
    result = screen_table(
        read_history(spark, data_dir), output, config, with_reports=False
    )
    return with_alert_rank(result.graded).select(*RESULT_COLUMNS, "alert_rank", LABEL)


def screening_config_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen the history once per stored configuration, each in its own directory, and summarise the runs."""
    output = Store.at(spark, output_dir, "screenings")
    return screen_per_configuration(
        read_history(spark, data_dir), read_run_configs(spark, data_dir), output
    )
