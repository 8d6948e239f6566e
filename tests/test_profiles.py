"""Test customer features against hand-computed values and check their numerical accuracy."""

import math
import random
import statistics

import pytest

from riskgrove.operators import profiles, scaling
from riskgrove.operators.correlation import correlation_matrix
from riskgrove.operators.reports import rank_by_volume
from riskgrove.schema import CUSTOMER_FEATURES
from tests.compare import assert_same_rows
from tests.tables import make_df, make_txn


def txn_with_balances(
    sender, receiver, txn_type, amount, old_balance, new_balance, **overrides
):
    return make_txn(
        sender,
        receiver,
        txn_type,
        amount,
        oldbalanceOrg=old_balance,
        newbalanceOrig=new_balance,
        **overrides,
    )


@pytest.fixture(scope="module")
def transactions(spark):
    return make_df(
        spark,
        [
            txn_with_balances("A", "X", "CASH_OUT", 100, 1000, 900),
            txn_with_balances("A", "Y", "TRANSFER", 300, 900, 600, isFraud=1),
            txn_with_balances("B", "M", "PAYMENT", 50, 50, 0),
            txn_with_balances("C", "X", "CASH_OUT", 200, 400, 200),
            txn_with_balances("C", "X", "CASH_OUT", 200, 200, 0),
            txn_with_balances("D", "Z", "CASH_IN", 500, 0, 500),
            txn_with_balances("E", None, None, None, 10, None),
            txn_with_balances(None, "X", "TRANSFER", 999, 999, 0),
        ],
    )


def test_features_match_hand_computed_values(transactions):
    assert_same_rows(
        profiles.customer_profiles(transactions, labelled=True),
        [
            ("A", 2, 200.0, 300.0, 400.0, 100.0, 950.0, 200.0, 1, 1, 0.5, 2, 1),
            ("B", 1, 50.0, 50.0, 50.0, 0.0, 50.0, 50.0, 0, 0, 0.0, 1, 0),
            ("C", 2, 200.0, 200.0, 400.0, 0.0, 300.0, 200.0, 2, 0, 1.0, 1, 0),
            ("D", 1, 500.0, 500.0, 500.0, 0.0, 0.0, -500.0, 0, 0, 0.0, 1, 0),
            ("E", 1, None, None, None, 0.0, 10.0, None, 0, 0, 0.0, 0, 0),
        ],
    )


def test_profiles_exclude_customers_below_min_transactions(transactions):
    assert {
        row.nameOrig for row in profiles.customer_profiles(transactions, 2).collect()
    } == {"A", "C"}


def test_volume_rank_breaks_ties_by_name_and_puts_nulls_last(transactions):
    ranked = rank_by_volume(profiles.customer_profiles(transactions)).orderBy(
        "volume_rank"
    )
    assert [row.nameOrig for row in ranked.collect()] == list("DACBE")


def test_audit_counts_nonfinite_values_and_logs_warning(transactions, caplog):
    audit = scaling.audit_nonfinite(
        profiles.customer_profiles(transactions), CUSTOMER_FEATURES
    )
    assert tuple(audit.filter("feature = 'ALL'").first()) == ("ALL", 55, 4, 0)
    assert "4 missing and 0 infinite" in caplog.text


@pytest.mark.parametrize("partitions", [1, 7])
def test_totals_are_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(partitions)
    amounts = [round(rng.lognormvariate(6, 3), 2) for _ in range(3000)]
    df = make_df(
        spark,
        [
            make_txn(receiver=f"X{rng.randrange(50)}", amount=amount)
            for amount in amounts
        ],
    )
    assert profiles.customer_profiles(
        df.repartition(partitions)
    ).first().total_amount == math.fsum(amounts)


def test_stddev_is_numerically_stable_with_large_mean(spark):
    amounts = [1e9 + cents / 100 for cents in (1, 2, 4, 8)]
    df = make_df(
        spark,
        [
            make_txn(amount=amount, step=1 + 24 * day)
            for day, amount in enumerate(amounts)
        ],
    )
    cumulative_rows = profiles.cumulative_daily_profiles(df).orderBy("day_no").collect()
    expected = [statistics.pstdev(amounts[:n]) for n in (1, 2, 3, 4)]
    assert [row.std_amount for row in cumulative_rows] == pytest.approx(
        expected, abs=1e-6
    )


def test_stddev_and_correlation_do_not_overflow_on_large_amounts(spark):
    txn_values = [("A", 1e200, 1), ("A", 3e200, 30), ("B", 1e200, 1), ("C", 0.0, 1)]
    df = make_df(
        spark,
        [make_txn(name, amount=amount, step=step) for name, amount, step in txn_values],
    )
    overall_df = profiles.customer_profiles(df)
    cumulative_df = profiles.cumulative_daily_profiles(df)
    assert overall_df.filter("nameOrig = 'A'").first().std_amount == pytest.approx(
        1e200
    )
    assert cumulative_df.filter("day_no = 2").first().std_amount == pytest.approx(1e200)
    correlations = correlation_matrix(
        overall_df.repartition(2), ["avg_amount", "total_transactions"]
    ).collect()
    assert sorted(row.correlation for row in correlations) == pytest.approx(
        [3**0.5 / 2, 3**0.5 / 2, 1, 1]
    )


def test_stddev_is_independent_of_row_order(spark):
    rng = random.Random(0)
    amounts = [round(rng.lognormvariate(6, 2), 2) for _ in range(30)]
    df = make_df(
        spark,
        [
            make_txn(f"C{n}", amount=amount)
            for n in range(50)
            for amount in rng.sample(amounts, 30)
        ],
    )
    assert profiles.customer_profiles(df).select("std_amount").distinct().count() == 1


def test_stddev_of_equal_amounts_is_exactly_zero(spark):
    df = make_df(
        spark, [make_txn(receiver=f"X{i % 7}", amount=0.1) for i in range(100)]
    )
    assert profiles.customer_profiles(df).first().std_amount == 0


def test_single_precision_rounds_and_overflows(spark):
    df = make_df(
        spark,
        [
            make_txn("A", amount=1234567.89),
            make_txn("B", amount=1e39),
            make_txn("C", amount=12.34),
        ],
    )
    result = profiles.single_precision_profiles(df).orderBy("nameOrig").collect()
    assert [row.max_amount for row in result[:2]] == [1234567.875, math.inf]
    assert [row.n_changed_amounts for row in result] == [1, 1, 0]
