"""Audit logging for successful and failed file screening runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskgrove.config import DEFAULTS, ScreeningConfig
from riskgrove.plans.screening import job
from riskgrove.registers.runs import RunLog
from riskgrove.schema import CUSTOMER_FEATURES
from riskgrove.sources import exports
from riskgrove.sources.csv_files import refused_files
from riskgrove.sources.deliveries import Delivery
from riskgrove.sources.store import Store


def run_log(output: Store) -> RunLog:
    """Return the audit log for an output store."""
    return RunLog(output.child("log"))


def screen_with_audit_log(
    open_delivery: Callable[[], Delivery],
    output: Store,
    config: ScreeningConfig = DEFAULTS,
) -> DataFrame:
    """Load and screen a delivery, and return the run's audit log entry.

    Errors, including those from opening the delivery, are logged with their cause and any rejected files, then re-raised.
    """
    loads = output.child(job.LOADS)
    n_previous_loads = loads.count()

    def log_run(entry: dict) -> DataFrame:
        if loads.count() == n_previous_loads:
            return run_log(output).add(entry, refused=None)
        file_statuses = loads.latest().read("files")
        return run_log(output).add(
            entry | _file_counts(file_statuses), refused_files(file_statuses)
        )

    try:
        result = job.screen_files(open_delivery(), output, config)
    except Exception as error:
        log_run({"status": "FAILED", "cause": f"{type(error).__name__}: {error}"})
        raise
    return log_run({"status": "DONE", **_extract_run_metrics(result)})


def _file_counts(file_statuses: DataFrame) -> dict:
    count_exprs = (
        "count_if(status = 'LOADED') AS n_files_loaded",
        "count_if(status != 'LOADED') AS n_files_refused",
    )
    return file_statuses.selectExpr(*count_exprs).first().asDict()


def _extract_run_metrics(result: job.ScreeningResult) -> dict:
    summary = result.summary
    exports_dir = f"{result.published.store.root}/{job.EXPORTS}"
    return summary | {
        "n_features": len(CUSTOMER_FEATURES),
        "cell_mean": summary["scaled_mean"],
        "cell_std": summary["scaled_std"],
        "alert_rate": summary["flagged_share"],
        "run_path": result.published.folder,
        "alerts_path": f"{exports_dir}/{exports.ALERTS}",
        "full_results_path": f"{exports_dir}/{exports.FULL_RESULTS}",
    }
