"""Tests for thresholds, risk levels and ties against hand-calculated results."""

import pytest

from riskgrove.operators.grading import RiskCutoffs, find_cutoffs, grade
from riskgrove.workspace import local_table


@pytest.mark.parametrize(
    "alerts, levels",
    [
        ([], []),
        ([7], ["HIGH"]),
        ([1, 2], ["LOW", "HIGH"]),
        ([1, 2, 3, 4, 5], ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH"]),
        ([1, 2, 3, 3], ["LOW", "MEDIUM", "HIGH", "HIGH"]),
        ([2, 2, 2], ["HIGH", "HIGH", "HIGH"]),
    ],
)
def test_assigns_risk_levels_and_handles_ties(spark, alerts, levels):
    scored_df = local_table(
        spark,
        zip([0.5] * 20 + [0.5 + offset / 64 for offset in alerts]),
        "score double",
    )
    graded_rows = (
        grade(scored_df, find_cutoffs(scored_df, 0.4)).orderBy("score").collect()
    )
    assert [row.risk_level for row in graded_rows] == ["NORMAL"] * 20 + levels
    assert [row.risk_score * 64 for row in graded_rows if row.is_anomaly] == alerts


@pytest.mark.parametrize(
    "n, n_alerts", [(1, 0), (47, 1), (101, 1), (102, 2), (499_953, 5000)]
)
def test_alert_count_for_distinct_scores(spark, n, n_alerts):
    assert (
        find_cutoffs(
            spark.range(n).selectExpr(f"sqrt((id + 1) / {n}) AS score"), 0.01
        ).n_alerts
        == n_alerts
    )


def test_grade_handles_missing_level_cutoffs_or_threshold(spark):
    scored_df = local_table(spark, [(0.9,)], "score double")
    assert grade(scored_df, RiskCutoffs(threshold=0.5)).first().risk_level == "LOW"
    assert tuple(grade(scored_df, RiskCutoffs()).first()) == (0.9, 0, None, "NORMAL")
