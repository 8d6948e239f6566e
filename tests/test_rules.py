"""Test boundary conditions of the pattern detection rules."""

import pytest

from riskgrove.operators import balances, rules
from riskgrove.sources.tables import read_history
from tests import tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import make_df, make_txn


def test_smurfing_window_and_limit_are_half_open(spark):
    rows = [
        *(
            make_txn("inside", step=step)
            for step in (1, 1, 2, 3, 24, 100, 101, 102, 103, 104)
        ),
        *(make_txn("too slow", step=step) for step in (1, 2, 3, 4, 25)),
        *(
            make_txn("at the limit", amount=amount)
            for amount in (1, 1, 1, 9999.99, 10000, 0)
        ),
    ]
    assert_same_rows(
        rules.detect_smurfing(make_df(spark, rows)), [("inside", 24, 5, 500.0, 10)]
    )


def test_cashout_ratio_threshold_is_exclusive(spark):
    rows = [
        make_txn(name, kind=txn_type)
        for name, n in (("A", 4), ("B", 5))
        for txn_type in ["CASH_OUT"] * n + [None]
    ]
    assert_same_rows(
        rules.find_high_cashout_customers(make_df(spark, rows)),
        [("B", 6, 5, 5 / 6, 500.0, 1)],
    )


def test_cashouts_match_latest_transfer_within_24_hours(spark):
    rows = [
        make_txn("S1", "mule", "TRANSFER", 400, step=10),
        make_txn("S2", "mule", "TRANSFER", 200, step=10),
        make_txn("mule", "mule", "TRANSFER", 100, step=11),
        make_txn("S3", "mule", "TRANSFER", None, step=40),
        *(
            make_txn("mule", "agent", "CASH_OUT", 100, step=step)
            for step in (9, 10, 34, 35, 40)
        ),
    ]
    assert_same_rows(
        rules.cashouts_after_transfers(make_df(spark, rows)),
        [
            (6, 2, "mule", "S2", 0, 0.5),
            (7, 2, "mule", "S2", 24, 0.5),
            (9, 4, "mule", "S3", 0, None),
        ],
    )


@pytest.mark.parametrize("block_bits", [0, 3, 30])
def test_balance_discontinuities_are_independent_of_block_size(
    spark, tmp_path, block_bits
):
    rows = [
        make_txn(
            "A",
            "B" if n % 3 == 0 else "A",
            step=1 + n // 100 - (n % 11 == 0),
            oldbalanceOrg=1 + (n % 7 == 0),
            newbalanceOrig=1,
            oldbalanceDest=1 + (n % 5 == 0),
            newbalanceDest=1,
        )
        for n in range(300)
    ]
    data_dir = tables.write(tmp_path, wallet_txns=rows)
    discontinuities = balances.find_balance_discontinuities(
        read_history(spark, data_dir), block_bits
    )
    assert_matches_sql(discontinuities, "balance_continuity", data_dir)
