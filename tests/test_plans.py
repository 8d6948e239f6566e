"""Check the physical plan properties that queries rely on to scale."""

import re

import pytest

from riskgrove.operators.findings import backtest, name_patterns
from riskgrove.operators.networks import trace_fraud
from riskgrove.operators.ordering import first_rows
from riskgrove.plans.catalog import all_queries
from riskgrove.sources.tables import read_history
from tests.tables import make_df, make_txn


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query) -> str:
        (
            all_queries()[query](spark, small_dir) if isinstance(query, str) else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_profiles_shuffle_unskewed_senders_once_and_split_hot_keys(plan_of):
    plan = plan_of("customer_features")
    assert (count(plan, "Scan"), count(plan, "Exchange")) == (2, 3)
    assert re.search(r"hashpartitioning\(nameOrig#\d+, nameDest#", plan)
    assert "PushedFilters: [IsNotNull(nameOrig)]" in plan
    assert not re.search("Join|oldbalanceDest|isFraud", plan)


def test_scoring_uses_one_python_eval_per_scan_and_no_extra_shuffle(plan_of):
    plan = plan_of("forest_score")
    assert count(plan, "ArrowEvalPython") == count(plan, "Scan")
    assert count(plan, "Exchange") == count(plan_of("customer_features"), "Exchange")


def test_sampling_and_tree_fitting_share_one_shuffle(plan_of):
    assert count(plan_of("forest_fit"), "Exchange") == 1


@pytest.mark.parametrize(
    "query", ["alert_evidence", "daily_review_queue", "review_sample"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        "customers_by_volume",
        "precision_at_k",
        "export_full_results",
        "balance_continuity",
    ],
)
def test_global_ordering_avoids_single_partition(spark, small_dir, recorded, query):
    with recorded() as metrics:
        all_queries()[query](spark, small_dir).collect()
    assert not re.search("Cartesian|NestedLoop", metrics.plans)
    assert all("Aggregate" in source for source in metrics.sources_of_single_partitions)


def test_row_limit_uses_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(first_rows(read_history(spark, small_dir), 100, ["row_no"]))
    assert "LessThanOrEqual(row_no" in plan and count(plan, "Exchange") == 0


def test_profiles_shuffle_few_bytes_per_row(spark, medium_dir, recorded):
    with recorded() as metrics:
        all_queries()["customer_features"](spark, medium_dir).collect()
    assert metrics.bytes_shuffled < 45 * read_history(spark, medium_dir).count()


@pytest.mark.parametrize("apply_rules", [name_patterns, backtest])
def test_combined_rules_scan_history_at_most_twice(
    spark, small_dir, as_if_large, recorded, apply_rules
):
    history = read_history(spark, small_dir)
    scored_df = spark.range(1).selectExpr(
        "'C1' AS nameOrig", "1 AS is_anomaly", "1D AS risk_score", "'LOW' AS risk_level"
    )
    with recorded() as metrics:
        apply_rules(history, scored_df).collect()
    assert metrics.rows_read < 2.1 * history.count()


def test_trace_fraud_materializes_only_the_frontier_per_hop(spark, recorded):
    fan_out_txns = [make_txn("F", f"D{n}", "TRANSFER", isFraud=1) for n in range(500)]
    chain_txns = [
        make_txn("D0" if n == 0 else f"L{n}", f"L{n + 1}", "TRANSFER") for n in range(5)
    ]
    with recorded() as metrics:
        assert (
            trace_fraud(make_df(spark, fan_out_txns + chain_txns))
            .filter("account = 'L5'")
            .first()
            .min_hops
            == 6
        )
    assert metrics.rows_written == 2 * 505
