"""Screen one table with multiple stored configurations."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from riskgrove.config import DEFAULTS, ScreeningConfig
from riskgrove.errors import ConfigError, NoCustomersError
from riskgrove.operators.ordering import first_rows_by_size
from riskgrove.plans.screening.job import screen_profiles, stored_profiles
from riskgrove.session import run_concurrently
from riskgrove.sources.store import Store
from riskgrove.sources.tables import RUN_SETTINGS
from riskgrove.workspace import local_table

log = logging.getLogger(__name__)

_METRIC_COLUMNS = (
    "n_rows",
    "n_customers",
    "n_alerts",
    "n_high",
    "n_medium",
    "n_low",
    "n_true_positives",
)
_SCHEMA = "config_id bigint, status string, " + ", ".join(
    f"{name} bigint" for name in _METRIC_COLUMNS
)


def screen_per_configuration(
    history: DataFrame, configurations: Sequence[Row], output: Store
) -> DataFrame:
    """Publish one run per configuration in its own directory, and return each run's ``status`` and metrics.

    Profiling is the most expensive step, so profiles are computed once per row limit and shared across runs.
    """
    spark = history.sparkSession
    extracts = first_rows_by_size(
        history, [settings.n_rows_to_load for settings in configurations], ["row_no"]
    )
    profile_dfs = run_concurrently(
        spark,
        (partial(stored_profiles, extract, DEFAULTS) for extract in extracts.values()),
    )
    profiles_by_limit = dict(zip(extracts, profile_dfs, strict=True))
    tasks = (
        partial(
            _run_configuration,
            settings,
            extracts[settings.n_rows_to_load],
            profiles_by_limit[settings.n_rows_to_load],
            output,
        )
        for settings in configurations
    )
    return local_table(spark, run_concurrently(spark, tasks), _SCHEMA)


def _run_configuration(
    settings: Row, extract: DataFrame, all_profiles: DataFrame, output: Store
) -> tuple:
    """Run one configuration. If it is invalid or has no customers, report input counts without failing other runs."""
    profiles = all_profiles.filter(
        f"total_transactions >= {settings.min_transactions_per_customer:d}"
    )
    run_store = output.child(f"config_{settings.config_id}")
    try:
        config = ScreeningConfig(**{name: settings[name] for name in RUN_SETTINGS})
        status, metrics = (
            "DONE",
            screen_profiles(
                extract, profiles, run_store, config, with_reports=False
            ).summary,
        )
    except (ConfigError, NoCustomersError) as error:
        log.warning("Configuration %d was not run: %s", settings.config_id, error)
        status = "INVALID" if isinstance(error, ConfigError) else "NO_CUSTOMERS"
        metrics = {"n_rows": extract.count(), "n_customers": profiles.count()}
    return settings.config_id, status, *map(metrics.get, _METRIC_COLUMNS)
