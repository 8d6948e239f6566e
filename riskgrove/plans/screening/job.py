"""The screening job: load, profile, train, grade, report and export.

A run's outputs are published atomically as one version of the output store, so readers
see either the previous run or the complete new one. An interrupted run can simply be rerun.
A file load becomes current only once a published run references it, so stored transactions and alerts stay consistent.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.config import DEFAULTS, ScreeningConfig
from riskgrove.operators import reports
from riskgrove.operators.correlation import correlation_matrix
from riskgrove.operators.grading import grade
from riskgrove.operators.model import (
    RiskModel,
    calibrate,
    score_and_materialize,
    train_detector,
)
from riskgrove.operators.ordering import first_rows
from riskgrove.operators.profiles import customer_profiles, to_single_precision
from riskgrove.operators.scaling import (
    describe_matrix,
    nonfinite_counts,
    warn_of_nonfinite,
)
from riskgrove.schema import CUSTOMER_FEATURES, LABEL, REQUIRED_COLUMNS
from riskgrove.session import run_concurrently
from riskgrove.sources import exports
from riskgrove.sources.csv_files import (
    load_delivery,
    loaded_transactions,
    refused_files,
    require_loadable,
)
from riskgrove.sources.deliveries import Delivery
from riskgrove.sources.models import load_model, save_model
from riskgrove.sources.store import Store, Version
from riskgrove.sources.tables import require_columns
from riskgrove.workspace import materialize

log = logging.getLogger(__name__)

TRANSACTIONS = "transactions"
LOADS = "loads"
EXPORTS = "exports"
SUMMARY_FILE = "summary.json"
REPORTS = {
    "cashout_boxplot": reports.cashout_box,
    "feature_correlation": correlation_matrix,
    "score_histogram": reports.risk_histogram,
    "top_alerts": reports.riskiest_alerts,
    "frequency_volume": reports.frequency_against_volume,
}
_FILE_ORDER = ("file_id", "line_id")


@dataclass(frozen=True)
class ScreeningResult:
    """Result of a screening run.

    Attributes:
        graded: All customers with their features, fraud label, anomaly flag, risk score and risk level.
        summary: The metrics written to ``summary.json``.
        published: The version holding the reports, model and summary. Exports are in the store's ``exports`` directory.
    """

    graded: DataFrame
    summary: dict
    published: Version


def screen_files(
    delivery: Delivery, output: Store, config: ScreeningConfig = DEFAULTS
) -> ScreeningResult:
    """Load CSV files and screen their customers."""
    return screen_load(
        load_files(delivery, output, config.n_rows_to_load), output, config
    )


def screen_load(
    load: Version, output: Store, config: ScreeningConfig = DEFAULTS
) -> ScreeningResult:
    """Screen the customers in a load that ``load_files`` wrote to ``output``, without rereading the source files."""
    transactions = first_rows(
        read_load_transactions(load), config.n_rows_to_load, _FILE_ORDER
    )
    return screen_profiles(
        transactions, stored_profiles(transactions, config), output, config, load=load
    )


def screen_table(
    transactions: DataFrame,
    output: Store,
    config: ScreeningConfig = DEFAULTS,
    with_reports: bool = True,
) -> ScreeningResult:
    """Screen the customers in a table. A row limit requires ``row_no``, or ``file_id`` and ``line_id``."""
    sort_columns = (
        _FILE_ORDER if set(_FILE_ORDER) <= set(transactions.columns) else ("row_no",)
    )
    expected_columns = (
        REQUIRED_COLUMNS
        if config.n_rows_to_load is None
        else (*REQUIRED_COLUMNS, *sort_columns)
    )
    require_columns(transactions, expected_columns, "The transactions table")
    input_df = first_rows(transactions, config.n_rows_to_load, sort_columns)
    return screen_profiles(
        input_df, stored_profiles(input_df, config), output, config, with_reports
    )


def screen_with_previous_run(
    previous_run: Version, transactions: DataFrame, output: Store
) -> ScreeningResult:
    """Screen a full table with a previous run's model, cutoffs and configuration, without retraining."""
    require_columns(transactions, REQUIRED_COLUMNS, "The transactions table")
    model = load_model(previous_run)
    config = ScreeningConfig(
        **previous_run.read_json(SUMMARY_FILE)["config"] | {"n_rows_to_load": None}
    )
    scored = score_and_materialize(
        model.detector, _labelled_profiles(transactions, config)
    )
    return _publish(
        transactions,
        grade(scored, model.cuts),
        model,
        output,
        config,
        with_reports=True,
    )


def load_files(
    delivery: Delivery, output: Store, n_rows_to_load: int | None = None
) -> Version:
    """Ingest the valid files. Rejected files are reported and their malformed lines are quarantined for repair."""
    with output.child(LOADS).publish("load") as load:
        transactions = load_delivery(delivery, load)
        if n_rows_to_load is not None:
            load.write(
                "first_rows", first_rows(transactions, n_rows_to_load, _FILE_ORDER)
            )
    require_loadable(load.read("files", "status string"))
    return load


def read_load_transactions(load: Version) -> DataFrame:
    """Read the transactions written by ``load_files``."""
    return (
        load.read("first_rows") if load.has("first_rows") else loaded_transactions(load)
    )


def current_load(output: Store) -> Version:
    """Return the load used by the latest completed file screening, or raise ``FileNotFoundError`` if there is none."""
    for run in reversed(output.versions()):
        if run.has(SUMMARY_FILE) and "load" in (summary := run.read_json(SUMMARY_FILE)):
            return Version(output.child(LOADS), summary["load"])
    raise FileNotFoundError(
        f"No screening of files has been published in {output.root}"
    )


def stored_profiles(transactions: DataFrame, config: ScreeningConfig) -> DataFrame:
    """Materialize customer features and fraud labels, since training makes several passes over them."""
    return materialize(_labelled_profiles(transactions, config), "profiles")


def screen_profiles(
    transactions: DataFrame,
    profiles: DataFrame,
    output: Store,
    config: ScreeningConfig,
    with_reports: bool = True,
    load: Version | None = None,
) -> ScreeningResult:
    """Train on the ``stored_profiles`` of the transactions, grade them and publish the run."""
    model, graded = calibrate(
        train_detector(profiles, config), profiles, config.contamination_rate
    )
    return _publish(transactions, graded, model, output, config, with_reports, load)


def _labelled_profiles(transactions: DataFrame, config: ScreeningConfig) -> DataFrame:
    input_df = (
        to_single_precision(transactions) if config.single_precision else transactions
    )
    return customer_profiles(
        input_df, config.min_transactions_per_customer, labelled=True
    )


def _publish(
    transactions: DataFrame,
    graded: DataFrame,
    model: RiskModel,
    output: Store,
    config: ScreeningConfig,
    with_reports: bool,
    load: Version | None = None,
) -> ScreeningResult:
    with output.publish("run") as run:

        def write_report(
            name: str, build_report: Callable[[DataFrame], DataFrame]
        ) -> None:
            run.write(f"reports/{name}", build_report(graded))

        tasks = [
            partial(
                exports.write_full_results,
                graded,
                run.path(f"{EXPORTS}/{exports.FULL_RESULTS}"),
            ),
            partial(
                exports.write_alerts, graded, run.path(f"{EXPORTS}/{exports.ALERTS}")
            ),
            *(
                partial(write_report, name, build_report)
                for name, build_report in REPORTS.items()
                if with_reports
            ),
            partial(save_model, model, run),
            partial(_compute_load_metrics, transactions, load),
            partial(_compute_scaling_metrics, graded, model),
            partial(_compute_customer_metrics, graded),
        ]
        *_, load_metrics, scaling_metrics, customer_metrics = run_concurrently(
            output.spark, tasks, at_once=len(tasks)
        )
        summary = load_metrics | scaling_metrics | customer_metrics
        run.write_json(SUMMARY_FILE, {"config": asdict(config), **summary})
    run.deliver(EXPORTS)
    _log_summary(summary, run)
    return ScreeningResult(graded, summary, run)


def _compute_load_metrics(transactions: DataFrame, load: Version | None) -> dict:
    metrics_df = transactions.agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(isFraud = 1) AS n_fraud"),
        F.expr("avg(isFraud) AS fraud_rate"),
    )
    file_metrics = (
        {
            "load": load.number,
            "n_refused_files": refused_files(load.read("files")).count(),
        }
        if load
        else {}
    )
    return {
        **file_metrics,
        "columns": transactions.columns,
        **metrics_df.first().asDict(),
    }


def _compute_scaling_metrics(graded: DataFrame, model: RiskModel) -> dict:
    stats = describe_matrix(
        model.detector.scaler.transform(graded, keys=()), CUSTOMER_FEATURES
    ).first()
    return {"scaled_mean": stats.cell_mean, "scaled_std": stats.cell_std}


def _compute_customer_metrics(graded: DataFrame) -> dict:
    metrics_df = graded.agg(
        *(
            F.expr(f"{count_expr} AS {name}")
            for name, count_expr in nonfinite_counts(CUSTOMER_FEATURES).items()
        ),
        *reports.level_counts(),
        F.expr("avg(is_anomaly) AS flagged_share"),
        F.expr(f"count_if(is_anomaly = 1 AND {LABEL} = 1) AS n_true_positives"),
        F.expr(f"avg(IF(is_anomaly = 1, {LABEL}, NULL)) AS precision"),
    )
    return metrics_df.first().asDict()


def _log_summary(summary: dict, run: Version) -> None:
    log.info(
        "Loaded %(n_rows)d transactions, %(n_fraud)d of them labelled as fraud", summary
    )
    if summary.get("n_refused_files"):
        log.warning("Refused %(n_refused_files)d files", summary)
    log.info("Screened %(n_customers)d customers", summary)
    log.info(
        "Scaled features have the mean %(scaled_mean)s and the deviation %(scaled_std)s",
        summary,
    )
    warn_of_nonfinite(summary)
    log.info(
        "Raised %(n_alerts)d alerts: %(n_high)d HIGH, %(n_medium)d MEDIUM, %(n_low)d LOW",
        summary,
    )
    if summary["n_alerts"]:
        log.info("Flagged a share of %(flagged_share).4f", summary)
        log.info(
            "Precision %(precision).4f: %(n_true_positives)d alerted customers have a fraud label",
            summary,
        )
    log.info(
        "Published in %s, with the exports in %s/%s",
        run.folder,
        run.store.root,
        EXPORTS,
    )
