"""Totals and subtotals of transactions for a compliance dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.functions.numbers import sum_finite
from riskgrove.functions.steps import day_no
from riskgrove.operators.grading import filter_alerts
from riskgrove.schema import CUSTOMER

_DIMENSIONS = ("day_no", "type", "risk_level")
_MEASURES = ("n_transactions", "n_fraud", "total_amount")

_PREVIOUS_DAY = f"lag(day_no) OVER (PARTITION BY {CUSTOMER} ORDER BY day_no)"
_PREVIOUS_TYPE = f"lag(type) OVER (PARTITION BY {CUSTOMER} ORDER BY type)"
# For each grouping set, flag the one (sender, day, type) row per group that adds the sender to the distinct count.
_FIRST_ROW_FLAGS = {
    "first_of_both": "true",
    "first_of_day": f"{_PREVIOUS_DAY} IS DISTINCT FROM day_no",
    "first_of_all": f"{_PREVIOUS_DAY} IS NULL",
    "first_of_type": f"{_PREVIOUS_TYPE} IS DISTINCT FROM type",
}


def compute_dashboard_totals(transactions: DataFrame, graded: DataFrame) -> DataFrame:
    """Compute totals for all eight grouping sets of day (D), type (T) and sender's risk level (L).

    Transactions are pre-aggregated by sender, day and type, which reduces a high-volume sender to a few
    rows. Flagging a sender's first row per day, per type and overall turns the distinct counts into
    sums, so the cube is built from a small table rather than from eight copies of a large one.
    """
    sender_totals = transactions.groupBy(
        CUSTOMER, day_no(), F.expr("coalesce(type, 'UNKNOWN') AS type")
    ).agg(
        F.count("*").alias("n_transactions"),
        F.expr("count_if(isFraud = 1) AS n_fraud"),
        sum_finite("amount").alias("total_amount"),
    )
    flagged = sender_totals.join(
        filter_alerts(graded).select(CUSTOMER, "risk_level"), CUSTOMER, "left"
    ).selectExpr(
        "day_no",
        "type",
        f"IF({CUSTOMER} IS NULL, 'UNKNOWN', coalesce(risk_level, 'NORMAL')) AS risk_level",
        *_MEASURES,
        *(
            f"int({CUSTOMER} IS NOT NULL AND {is_first}) AS {name}"
            for name, is_first in _FIRST_ROW_FLAGS.items()
        ),
    )
    sum_exprs = [F.sum(name).alias(name) for name in (*_MEASURES, *_FIRST_ROW_FLAGS)]
    cube = (
        flagged.groupBy(*_DIMENSIONS).agg(*sum_exprs).cube(*_DIMENSIONS).agg(*sum_exprs)
    )
    n_customers = """CASE
        WHEN day_no IS NULL AND type IS NULL THEN first_of_all
        WHEN day_no IS NULL THEN first_of_type
        WHEN type IS NULL THEN first_of_day
        ELSE first_of_both
    END"""
    return cube.selectExpr(
        "concat(nvl2(day_no, 'D', '-'), nvl2(type, 'T', '-'), nvl2(risk_level, 'L', '-')) AS grouped_by",
        "coalesce(day_no, 0) AS day_no",
        "coalesce(type, 'ALL') AS type",
        "coalesce(risk_level, 'ALL') AS risk_level",
        "n_transactions",
        f"{n_customers} AS n_customers",
        "n_fraud",
        "total_amount",
    )
