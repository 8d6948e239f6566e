"""Report tables for a run's summary and charts. ``graded`` is the output of ``grading.grade``."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgrove.functions.numbers import share, round_to_cents
from riskgrove.operators.grading import filter_alerts, risk_sort_order
from riskgrove.operators.ordering import with_rank
from riskgrove.operators.quantiles import UNIT_RANGE, OrderStatistics
from riskgrove.schema import CUSTOMER
from riskgrove.workspace import with_group_values

HISTOGRAM_BINS = 50
TOP_ALERTS = 20
SHORT_ID_LENGTH = 6
# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def with_volume(profiles: DataFrame) -> DataFrame:
    """Add ``volume``, the total amount rounded to cents, so that floating-point error doesn't affect sort order.

    It is a column because Spark would re-evaluate a sort expression for every comparison.
    """
    return profiles.withColumn("volume", round_to_cents("total_amount"))


def volume_sort_order() -> list[Column]:
    """Return sort expressions for descending ``volume``, breaking ties by customer ID."""
    return [F.desc_nulls_last("volume"), F.asc(CUSTOMER)]


def rank_by_volume(profiles: DataFrame) -> DataFrame:
    """Rank all customers by total transaction amount."""
    metrics = ("total_transactions", "total_amount")
    ranked = with_rank(
        with_volume(profiles.select(CUSTOMER, *metrics)),
        volume_sort_order(),
        "volume_rank",
    )
    return ranked.select(CUSTOMER, "volume_rank", *metrics)


def level_counts() -> list[Column]:
    """Return aggregates that count total, normal and flagged customers, and alerts per risk level."""
    return [
        F.expr("count(*) AS n_customers"),
        F.expr("count_if(is_anomaly = 0) AS n_normal"),
        F.expr("count_if(is_anomaly = 1) AS n_alerts"),
        *(
            F.expr(f"count_if(risk_level = '{level}') AS n_{level.lower()}")
            for level in ("HIGH", "MEDIUM", "LOW")
        ),
    ]


def summarize_risk(graded: DataFrame) -> DataFrame:
    """Return one row with the counts per risk level and the alert rate."""
    return graded.agg(*level_counts()).withColumn(
        "alert_rate", share("n_alerts", "n_customers")
    )


def riskiest_alerts(graded: DataFrame, k: int = TOP_ALERTS) -> DataFrame:
    """Return the top ``k`` alerts by risk, with IDs shortened for display. Only these ``k`` rows are ranked."""
    top_alerts = filter_alerts(graded).orderBy(*risk_sort_order()).limit(k)
    return top_alerts.select(
        F.row_number()
        .over(Window.partitionBy("is_anomaly").orderBy(*risk_sort_order()))
        .alias("alert_rank"),
        CUSTOMER,
        F.concat(F.lit("..."), F.right(CUSTOMER, F.lit(SHORT_ID_LENGTH))).alias(
            "short_id"
        ),
        "risk_score",
        "risk_level",
    )


def _score_ranges(graded: DataFrame, bins: int) -> DataFrame:
    """Compute each cohort's ``size``, score range and bin width. A constant score gets a range of width 1."""
    score_stats = graded.groupBy("is_anomaly").agg(
        F.count("*").alias("size"),
        F.min("risk_score").alias("least"),
        F.max("risk_score").alias("most"),
    )
    return score_stats.selectExpr(
        "is_anomaly",
        "size",
        "least = most AS is_single",
        "IF(is_single, least - 0.5, least) AS low",
        "IF(is_single, most + 0.5, most) AS high",
        f"IF(is_single, 1, most - least) / {bins:d} AS width",
    )


def risk_histogram(graded: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute density histograms of ``risk_score`` for normal and flagged customers, each over its own range."""

    def bin_edge_sql(index: str) -> str:
        return f"IF({index} = {bins}, high, low + ({index}) * width)"

    # The estimated bin index can be off by one near an edge, so correct it against the reported edges.
    corrected_bin = f"guess - int(risk_score < {bin_edge_sql('guess')}) + int(risk_score >= {bin_edge_sql('guess + 1')})"
    ranges = _score_ranges(graded, bins)
    binned = (
        graded.join(F.broadcast(ranges), "is_anomaly")
        .selectExpr("*", f"least(int((risk_score - low) / width), {bins - 1}) AS guess")
        .selectExpr(
            *ranges.columns,
            f"IF(is_single, {bins // 2}, least({corrected_bin}, {bins - 1})) AS bin",
            "1 AS n",
        )
    )
    all_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin", "0 AS n"
    )
    bin_counts = (
        binned.union(all_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("n").alias("n"))
    )
    return bin_counts.selectExpr(
        "is_anomaly",
        "bin",
        f"{bin_edge_sql('bin')} AS bin_low",
        f"{bin_edge_sql('bin + 1')} AS bin_high",
        "n",
        "n / (size * width) AS density",
    )


def frequency_against_volume(graded: DataFrame) -> DataFrame:
    """Return each customer's transaction count and ln(1 + total amount), which is null for totals of -1 or less."""
    log_total = F.log1p("total_amount").alias("log_total_amount")
    return graded.select(CUSTOMER, "is_anomaly", "total_transactions", log_total)


def cashout_box(graded: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of ``cashout_ratio`` for normal and flagged customers."""
    ratio_stats = OrderStatistics(
        graded, "cashout_ratio", by="is_anomaly", within=UNIT_RANGE
    )
    quartiles = ratio_stats.quantiles([Fraction(1, 4), Fraction(1, 2), Fraction(3, 4)])
    iqr_margin = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    return (
        with_group_values(
            graded, "is_anomaly", quartiles, "q1 double, median double, q3 double"
        )
        .selectExpr(
            "*",
            f"IF(cashout_ratio BETWEEN q1 - {iqr_margin} AND q3 + {iqr_margin}, cashout_ratio, NULL) AS inside",
        )
        .groupBy("is_anomaly", "q1", "median", "q3")
        .agg(
            F.expr("count(*) AS n_customers"),
            F.expr("least(min(inside), q1) AS whisker_low"),
            F.expr("greatest(max(inside), q3) AS whisker_high"),
            F.expr("count_if(inside IS NULL) AS n_outliers"),
        )
        .select(
            "is_anomaly",
            "n_customers",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "n_outliers",
        )
    )
