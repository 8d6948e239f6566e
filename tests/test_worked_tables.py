"""Check query edge cases against hand-computed results for small inputs."""

from math import inf, nan

import pytest

from riskgrove.plans.catalog import all_queries
from riskgrove.streaming.runner import STATE_PARTITIONS_SETTING
from tests import tables
from tests.compare import assert_same_rows
from tests.tables import HEADER, make_message, make_txn

DIRTY_TXNS = [
    make_txn("A", amount=nan, step=9, isFraud=1),
    make_txn("A", amount=nan, step=9, isFraud=1),
    make_txn("A", amount=None, step=9, isFraud=1),
    make_txn(
        "a", "a", "TRANSFER", -2.0, step=30, oldbalanceDest=1.0, newbalanceDest=5.0
    ),
    make_txn(None, "a", "transfer", 0.0, oldbalanceDest=inf),
    make_txn(None, "a", "transfer", -0.0, oldbalanceDest=inf),
    make_txn("A ", None, amount=-inf),
]


@pytest.fixture
def ask(spark, tmp_path, configure):
    configure({STATE_PARTITIONS_SETTING: "1"})
    return lambda name, **rows_by_table: all_queries()[name](
        spark, tables.write(tmp_path / name, **rows_by_table)
    )


def test_load_summary_and_column_quality(ask):
    assert_same_rows(
        ask("load_summary", wallet_txns=DIRTY_TXNS),
        [(7, 3, 3 / 7, 3, f"row_no,{HEADER}")],
    )
    quality = {
        row[0]: row[1:]
        for row in ask("column_quality", wallet_txns=DIRTY_TXNS).collect()
    }
    assert (len(quality), quality["amount"], quality["nameOrig"]) == (
        11,
        (1, 2, 1, 1, 2),
        (2, 0, 0, 0, 3),
    )


def test_duplicates_include_nan_and_signed_zeros(ask):
    expected = [(1, 2, 2, 9, "A", nan), (5, 6, 2, 1, None, 0.0)]
    assert_same_rows(ask("duplicate_transactions", wallet_txns=DIRTY_TXNS), expected)


def test_row_caps(ask):
    configs = [
        (config_id, 0.01, 200, 42, cap, 1)
        for config_id, cap in enumerate([3, 3, 4, 99, 0, None])
    ]
    expected = [(3, 3, 3, 9, 1, 3), (4, 4, 4, 30, 2, 3), (99, 7, 7, 30, 3, 3)]
    assert_same_rows(
        ask("row_cap_load", wallet_txns=DIRTY_TXNS, run_configs=configs), expected
    )


def test_active_customers_exclude_null_senders(ask):
    assert_same_rows(ask("active_customers", wallet_txns=DIRTY_TXNS[1:]), [("A", 2)])
    eligible_df = ask("eligible_transactions", wallet_txns=DIRTY_TXNS[1:])
    assert_same_rows(
        eligible_df.select("row_no", "sender_transactions"), [(1, 2), (2, 2)]
    )


def test_receiver_features_ignore_non_finite_values(ask):
    expected = [("X", 3, 1, 0, None, None, 0.0), ("a", 3, 1, 1, -2.0, 0.0, 4.0)]
    assert_same_rows(ask("receiver_features", wallet_txns=DIRTY_TXNS), expected)


def test_drift_between_adjacent_weeks_only(ask):
    amounts_by_step = {168: [1.0, 2.0, 3.0, inf], 169: [2.0000001, 4.0], 505: [9.0]}
    rows = [
        make_txn(f"C{n}", amount=amount, step=step)
        for step in amounts_by_step
        for n, amount in enumerate(amounts_by_step[step])
    ]
    drift_df = ask("feature_drift", wallet_txns=rows).filter(
        "feature IN ('max_amount', 'total_transactions')"
    )
    assert_same_rows(
        drift_df, [(2, "max_amount", 2, 4, 0.5), (2, "total_transactions", 2, 4, 0.0)]
    )


def test_equally_correlated_pairs_share_a_rank(ask):
    rows = [
        make_txn(f"C{n}", amount=float(n), oldbalanceOrg=old_balance)
        for n, old_balance in enumerate([1.0, 3.0, 2.0])
    ]
    pairs = {
        row[:2]: row[2:]
        for row in ask("correlation_triangle", wallet_txns=rows).collect()
    }
    assert len(pairs) == 55 and pairs["avg_amount", "total_transactions"] == (
        None,
        None,
    )
    assert pairs["max_amount", "avg_amount"] == pytest.approx((1, 1))
    assert pairs["avg_balance_before", "total_amount"] == pytest.approx((0.5, 5))


def test_layering_requires_ten_distinct_receivers(ask):
    rows = [
        make_txn("nine", receiver, "TRANSFER")
        for receiver in [*"1234567899", "nine", None]
    ] + [make_txn("nine", "0")]
    rows += [
        make_txn("ten", f"R{n % 10}", "TRANSFER", 5.0 if n else nan, step=3 + n)
        for n in range(11)
    ]
    assert_same_rows(
        ask("layering_fan_out", wallet_txns=rows), [("ten", 10, 11, 50.0, 3, 13)]
    )


def test_balance_mismatch_threshold_is_half_a_cent(ask):
    cases = [
        ("DEBIT", 90.004),
        ("DEBIT", 90.006),
        ("CASH_IN", 110),
        ("CASH_IN", 90),
        ("debit", 1),
        ("DEBIT", nan),
    ]
    rows = [
        make_txn(
            None,
            kind=txn_type,
            amount=10.0,
            oldbalanceOrg=100.0,
            newbalanceOrig=new_balance,
        )
        for txn_type, new_balance in cases
    ]
    expected = [(2, None, "DEBIT", 10.0, 0.01), (4, None, "CASH_IN", 10.0, -20.0)]
    assert_same_rows(ask("balance_mismatch", wallet_txns=[*rows, make_txn()]), expected)


def test_balance_continuity_checks_sender_and_receiver_entries_in_time_order(ask):
    rows = [
        make_txn("A", step=3, oldbalanceOrg=70.006, newbalanceOrig=60.0),
        make_txn("A", step=1, oldbalanceOrg=100.0, newbalanceOrig=50.0),
        make_txn("B", "A", step=2, oldbalanceDest=50.004, newbalanceDest=70.0),
        make_txn("A", step=3),
        make_txn(
            "A",
            "A",
            step=4,
            oldbalanceOrg=60.0,
            newbalanceOrig=40.0,
            oldbalanceDest=60.0,
            newbalanceDest=80.0,
        ),
    ]
    expected = [(1, "SENDER", "A", 3, 0.01), (5, "RECEIVER", "A", 5, 20.0)]
    assert_same_rows(ask("balance_continuity", wallet_txns=rows), expected)


def test_message_is_late_after_more_than_24_hours(ask):
    feed = [
        make_message(1, hours_late=24),
        make_message(2, hours_late=24.001),
        make_message(3, None),
        make_message(4, step=None),
    ]
    ingested_df = ask(
        "stream_feed_ingest",
        txn_feed=[*feed, *feed, make_message(5, receiver=None, amount=nan)],
    )
    statuses = ["ON_TIME", "LATE", "REJECTED", "REJECTED", "ON_TIME"]
    assert_same_rows(ingested_df.select("txn_id", "status"), enumerate(statuses, 1))
