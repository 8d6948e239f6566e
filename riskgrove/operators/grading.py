"""Convert isolation scores to anomaly flags, risk levels and ranked alerts."""

from collections.abc import Hashable
from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrove.functions import sql
from riskgrove.operators.ordering import with_rank
from riskgrove.operators.quantiles import UNIT_RANGE, OrderStatistics
from riskgrove.schema import CUSTOMER
from riskgrove.workspace import local_table

# Quantiles of the alerts' risk scores used as lower bounds for MEDIUM and HIGH.
LEVEL_QUANTILES = (Fraction(1, 4), Fraction(3, 4))


@dataclass(frozen=True)
class RiskCutoffs:
    """The alert threshold on ``score`` and the risk level cutoffs on ``risk_score``."""

    n_customers: int = 0
    threshold: float | None = None
    n_alerts: int = 0
    low_cut: float | None = None
    high_cut: float | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the cutoffs as a single-row DataFrame."""
        schema = "n_customers bigint, threshold double, n_alerts bigint, low_cut double, high_cut double"
        return local_table(spark, [astuple(self)], schema)


def threshold_quantile(contamination_rate: float) -> Fraction:
    """Return the quantile ``1 - contamination_rate``, parsing the rate as a decimal to avoid floating-point error."""
    return 1 - Fraction(str(contamination_rate))


def find_cutoffs_by_group(
    scored: DataFrame, contamination_rate: float, by: str | None
) -> dict[Hashable, RiskCutoffs]:
    """Compute exact cutoffs for each of a few groups of materialized scores. Ties at the threshold are not alerts."""
    score_stats = OrderStatistics(scored, "score", by, within=UNIT_RANGE)
    alert_quantile = threshold_quantile(contamination_rate)
    # Also request the expected risk level quantiles (assuming no ties), so they share the threshold's passes.
    quantiles = score_stats.quantiles(
        [
            alert_quantile,
            *(alert_quantile + (1 - alert_quantile) * q for q in LEVEL_QUANTILES),
        ]
    )
    thresholds = {group: values[:1] for group, values in quantiles.items()}
    n_normal = {
        group: count for group, (count,) in score_stats.counts_up_to(thresholds).items()
    }
    level_scores = score_stats.quantiles(LEVEL_QUANTILES, skip=n_normal)
    cutoffs = {}
    for group, n_scored in score_stats.sizes.items():
        (threshold,) = thresholds[group]
        level_cutoffs = (value - threshold for value in level_scores.get(group, []))
        cutoffs[group] = RiskCutoffs(
            n_scored, threshold, n_scored - n_normal[group], *level_cutoffs
        )
    return cutoffs


def find_cutoffs(scored: DataFrame, contamination_rate: float) -> RiskCutoffs:
    """Compute exact global cutoffs from materialized scores."""
    return find_cutoffs_by_group(scored, contamination_rate, by=None).get(
        None, RiskCutoffs()
    )


def find_thresholds(
    scored: DataFrame, contamination_rate: float, by: str
) -> dict[Hashable, float]:
    """Compute the exact alert threshold for each of a few groups of materialized scores, using shared passes."""
    score_stats = OrderStatistics(scored, "score", by, within=UNIT_RANGE)
    return {
        group: values[0]
        for group, values in score_stats.quantiles(
            [threshold_quantile(contamination_rate)]
        ).items()
    }


def grade(scored: DataFrame, cutoffs: RiskCutoffs, score: str = "score") -> DataFrame:
    """Add ``is_anomaly``, ``risk_score`` (the score minus the threshold) and ``risk_level``."""
    risk_expr = f"({score} - {sql.number(cutoffs.threshold)})"
    level_expr = f"""CASE
        WHEN {risk_expr} >= {sql.number(cutoffs.high_cut)} THEN 'HIGH'
        WHEN {risk_expr} >= {sql.number(cutoffs.low_cut)} THEN 'MEDIUM'
        ELSE 'LOW'
    END"""
    return scored.selectExpr(
        "*",
        f"IF({risk_expr} > 0, 1, 0) AS is_anomaly",
        f"{risk_expr} AS risk_score",
        f"IF({risk_expr} > 0, {level_expr}, 'NORMAL') AS risk_level",
    )


def filter_alerts(graded: DataFrame) -> DataFrame:
    """Return the rows flagged as anomalies."""
    return graded.filter("is_anomaly = 1")


def risk_sort_order() -> list[Column]:
    """Return the sort order for alert review: descending risk score, with ties broken by customer."""
    return [F.desc("risk_score"), F.asc(CUSTOMER)]


def with_alert_rank(graded: DataFrame) -> DataFrame:
    """Add ``alert_rank``, which is null for normal customers. Only the alerts are sorted."""
    ranked = with_rank(filter_alerts(graded), risk_sort_order(), "alert_rank")
    return ranked.unionByName(graded.filter("is_anomaly = 0"), allowMissingColumns=True)
