"""Evaluation of scores and alerts against fraud labels and investigators' verdicts.

``labelled`` is a materialized table of scored or graded customers with an ``is_real_fraud`` column.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.functions import sql
from riskgrove.functions.numbers import share
from riskgrove.operators.grading import filter_alerts, risk_sort_order
from riskgrove.operators.ordering import with_running_totals
from riskgrove.operators.quantiles import UNIT_RANGE, OrderStatistics
from riskgrove.operators.tallies import aggregate_rows, with_precision_and_recall
from riskgrove.schema import CUSTOMER, LABEL


def with_outcomes(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``is_real_fraud`` from ``labels`` and add each prediction's confusion matrix ``outcome``.

    ``labels`` must have at most one row per customer. Unlabelled customers are treated as not fraudulent.
    """
    labelled = predictions.join(
        labels.select(CUSTOMER, LABEL), CUSTOMER, "left"
    ).fillna({LABEL: 0})
    outcome = f"concat(IF(is_anomaly = {LABEL}, 'TRUE', 'FALSE'), IF(is_anomaly = 1, '_POSITIVE', '_NEGATIVE'))"
    return labelled.withColumn("outcome", F.expr(outcome))


def compute_alert_precision(labelled: DataFrame) -> DataFrame:
    """Return the fraction of alerts that are fraudulent as a single row, or no rows if there are no alerts."""
    return (
        filter_alerts(labelled)
        .agg(
            F.avg(LABEL).alias("precision"),
            F.count("*").alias("n_alerts"),
            F.sum(LABEL).alias("n_true_positives"),
        )
        .filter("n_alerts > 0")
    )


def compute_precision_curve(labelled: DataFrame) -> DataFrame:
    """Compute precision and recall at each rank ``k`` of the alert list."""
    alerts = filter_alerts(labelled).select(CUSTOMER, "risk_score", LABEL)
    curve = with_running_totals(
        alerts, risk_sort_order(), {"k": "1", "n_true_positives": LABEL}
    )
    n_fraudulent = F.lit(labelled.filter(f"{LABEL} = 1").count()).alias("n_fraudulent")
    return with_precision_and_recall(
        curve.select("k", CUSTOMER, "n_true_positives", n_fraudulent), n_flagged="k"
    )


def compute_verdict_precision_curve(
    graded: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute the fraction of decided cases confirmed as fraud at each rank ``k`` of the alert list.

    Args:
        verdicts: At most one current ``verdict`` per customer.
    """
    alerts = filter_alerts(graded).select(CUSTOMER, "risk_score")
    alert_verdicts = alerts.join(
        verdicts.select(CUSTOMER, "verdict"), CUSTOMER, "left"
    ).fillna({"verdict": "UNREVIEWED"})
    increments = {
        "k": "1",
        "n_decided": "int(verdict IN ('FRAUD', 'CLEARED'))",
        "n_confirmed": "int(verdict = 'FRAUD')",
    }
    return with_running_totals(alert_verdicts, risk_sort_order(), increments).select(
        "k",
        CUSTOMER,
        "verdict",
        "n_decided",
        "n_confirmed",
        share("n_confirmed", "n_decided").alias("precision"),
    )


def compute_ranking_metrics(labelled: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and average precision of ``score``. Tied scores are aggregated first."""
    score_counts = labelled.groupBy("score").agg(
        F.count("*").alias("n"), F.sum(LABEL).alias("fraud")
    )
    curve = with_running_totals(
        score_counts, [F.desc("score")], {"n_so_far": "n", "fraud_so_far": "fraud"}
    )
    concordant_pairs = "sum((n - fraud) * (fraud_so_far - fraud / 2))"
    total_pairs = "double(sum(fraud)) * sum(n - fraud)"
    return curve.agg(
        F.expr("coalesce(sum(n), 0) AS n_customers"),
        F.expr("coalesce(sum(fraud), 0) AS n_fraud_customers"),
        share(concordant_pairs, total_pairs).alias("roc_auc"),
        share("sum(fraud * (fraud_so_far / n_so_far))", "sum(fraud)").alias(
            "average_precision"
        ),
    )


def sweep_contamination(
    labelled: DataFrame, rates_per_mille: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Compute the threshold, alert count, precision and recall per contamination rate, sharing scans across rates."""
    probabilities = [1 - Fraction(rate, 1000) for rate in rates_per_mille]
    quantiles = OrderStatistics(labelled, "score", within=UNIT_RANGE).quantiles(
        probabilities
    )
    thresholds = map(sql.number, quantiles.get(None, [None] * len(probabilities)))
    row_exprs = (
        {
            "rate_per_mille": f"{rate:d}",
            "threshold": threshold,
            "n_alerts": f"count_if(score > {threshold})",
            "n_true_positives": f"count_if(score > {threshold} AND {LABEL} = 1)",
            "n_fraudulent": f"sum({LABEL})",
        }
        for rate, threshold in zip(rates_per_mille, thresholds, strict=True)
    )
    return with_precision_and_recall(
        aggregate_rows(labelled, row_exprs), n_flagged="n_alerts"
    )
