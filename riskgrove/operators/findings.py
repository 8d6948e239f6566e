"""Comparison of isolation forest alerts with pattern rule matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrove.functions import sql
from riskgrove.operators.balances import balance_discrepancy
from riskgrove.operators.grading import filter_alerts
from riskgrove.operators.joins import materialize_if_small, filter_by_keys
from riskgrove.operators.profiles import filter_with_sender
from riskgrove.operators.rules import (
    has_high_fan_out,
    has_high_cashout_ratio,
    detect_smurfing,
)
from riskgrove.operators.tallies import aggregate_rows, with_precision_and_recall
from riskgrove.schema import CUSTOMER

# Maps each pattern's detector name to its flag column on an alert.
PATTERNS = {
    "SMURFING": "is_smurfing",
    "LAYERING": "is_layering",
    "CASHOUT": "is_cashout_structuring",
    "BALANCE": "is_balance_manipulation",
}


def _flag_patterns(transactions: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per customer with a flag per pattern (true if it matches) and the ``extra_aggs`` columns.

    Only smurfing needs a separate scan, because it depends on the time order of transactions.
    """
    aggs = {
        "LAYERING": has_high_fan_out(),
        "CASHOUT": has_high_cashout_ratio(),
        "BALANCE": F.bool_or(balance_discrepancy() != 0),
        **extra_aggs,
    }
    flags = (
        filter_with_sender(transactions)
        .groupBy(CUSTOMER)
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    return flags.join(
        detect_smurfing(transactions).selectExpr(CUSTOMER, "true AS SMURFING"),
        CUSTOMER,
        "left",
    )


def name_patterns(transactions: DataFrame, graded: DataFrame) -> DataFrame:
    """Annotate each alert with the patterns its customer matches. Rules need only that customer's own transactions."""
    alerts = materialize_if_small(
        filter_alerts(graded).select(CUSTOMER, "risk_score", "risk_level")
    )
    alert_patterns = alerts.join(
        _flag_patterns(filter_by_keys(transactions, alerts, [CUSTOMER])),
        CUSTOMER,
        "left",
    )
    flagged = alert_patterns.selectExpr(
        *alerts.columns,
        *(f"{name} IS TRUE AS {flag}" for name, flag in PATTERNS.items()),
    )
    return flagged.selectExpr("*", f"{sql.count_true(PATTERNS.values())} AS n_patterns")


def backtest(transactions: DataFrame, graded: DataFrame) -> DataFrame:
    """Compute precision, recall and exclusive true positives for the forest, each rule and the source system's flag."""
    detectors = ["FOREST", *PATTERNS, "SOURCE_FLAG"]
    label_aggs = {
        "SOURCE_FLAG": F.expr("bool_or(isFlaggedFraud = 1)"),
        "is_fraudulent": F.expr("bool_or(isFraud = 1)"),
    }
    alerts = filter_alerts(graded).selectExpr(CUSTOMER, "true AS FOREST")
    customers = (
        _flag_patterns(transactions, **label_aggs)
        .join(alerts, CUSTOMER, "left")
        .fillna(False)
    )
    row_exprs = (
        {
            "detector": sql.text(name),
            "n_flagged": f"count_if({name})",
            "n_true_positives": f"count_if({name} AND is_fraudulent)",
            "n_found_alone": f"count_if({name} AND is_fraudulent AND {sql.count_true(detectors)} = 1)",
            "n_fraudulent": "count_if(is_fraudulent)",
        }
        for name in detectors
    )
    return with_precision_and_recall(
        aggregate_rows(customers, row_exprs), n_flagged="n_flagged"
    )
