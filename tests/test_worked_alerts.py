"""Check the alert queries against hand-computed results for a small transaction history.

The forest splits only on a customer's maximum amount. Of 501 customers, "top" ranks first, "a", "b" and "c"
tie for second, and all others tie at the threshold. "top", "b", "N000" and "N001" are fraudulent.
"""

import math

import pytest

from riskgrove.plans.catalog import all_queries
from riskgrove.streaming.runner import STATE_PARTITIONS_SETTING
from tests import tables
from tests.compare import assert_same_rows
from tests.tables import make_message, make_review, make_txn


def average_path_length(n_rows: int) -> float:
    return 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows


def score(path_length: float) -> float:
    return 2 ** (-path_length / average_path_length(256))


NORMAL = score(1 + average_path_length(253))
TIED = score(3)
TOP = score(2)
FOREST = [(0, 1, 0, 256, 2, 1e3), (0, 2, 1, 253, None, None), (0, 3, 1, 3, 2, 1e5)]
FOREST += [(0, 6, 2, 2, None, None), (0, 7, 2, 1, None, None)]
HISTORY = [
    *[make_txn("top", amount=5.0)] * 5,
    make_txn("top", amount=200_000.0, isFraud=1),
    make_txn("top", amount=math.nan, isFraud=1),
    make_txn("b", kind="CASH_OUT", amount=20_000.0, isFraud=1, oldbalanceOrg=1.0),
    make_txn("b", kind="CASH_OUT", amount=20_000.0, oldbalanceOrg=1.0),
    make_txn("b", kind="CASH_OUT", amount=20_000.0, step=25),
    *(make_txn("a", f"R{n}", "TRANSFER", 20_000.0, step=25) for n in range(10)),
    *(
        make_txn("c", receiver, "TRANSFER", 20_000.0, step=24)
        for receiver in "c123456789"
    ),
    *(
        make_txn(f"N{n:03d}", isFraud=int(n < 2), isFlaggedFraud=1 if n == 0 else None)
        for n in range(497)
    ),
    make_txn(None, kind=None, amount=math.inf, isFraud=1, isFlaggedFraud=1),
]
REVIEWS = [
    make_review(1, "top", "OPEN"),
    make_review(2, "a", "FRAUD", 1),
    make_review(3, "a", "CLEARED", 2),
]
REVIEWS += [
    make_review(4, "c", "FRAUD"),
    make_review(4, "c", "FRAUD"),
    make_review(5, "N005", "FRAUD"),
]


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    tables.write(
        data_dir, wallet_txns=HISTORY, saved_forest=FOREST, case_reviews=REVIEWS
    )
    return lambda name: all_queries()[name](spark, str(data_dir))


def test_ranked_alerts_and_risk_summary(ask):
    ranked_df = ask("ranked_alerts").select(
        "alert_rank", "nameOrig", "risk_score", "risk_level"
    )
    tied_rows = [
        (rank, name, TIED - NORMAL, "MEDIUM") for rank, name in enumerate("abc", 2)
    ]
    assert_same_rows(ranked_df, [(1, "top", TOP - NORMAL, "HIGH"), *tied_rows])
    assert_same_rows(ask("risk_summary"), [(501, 497, 4, 1, 3, 0, 4 / 501)])


def test_outcomes_and_precision(ask):
    outcomes_df = ask("alert_outcomes").groupBy("is_anomaly", "is_real_fraud").count()
    assert_same_rows(outcomes_df, [(1, 1, 2), (1, 0, 2), (0, 1, 2), (0, 0, 495)])
    assert_same_rows(ask("alert_precision"), [(0.5, 4, 2)])


def test_precision_at_k(ask):
    expected_from_labels = [
        (1, "top", 1, 1.0, 0.25),
        (2, "a", 1, 0.5, 0.25),
        (3, "b", 2, 2 / 3, 0.5),
        (4, "c", 2, 0.5, 0.5),
    ]
    assert_same_rows(ask("precision_at_k"), expected_from_labels)
    expected_from_reviews = [
        (1, "top", "OPEN", 0, 0, None),
        (2, "a", "CLEARED", 1, 0, 0.0),
    ]
    expected_from_reviews += [
        (3, "b", "UNREVIEWED", 1, 0, 0.0),
        (4, "c", "FRAUD", 2, 1, 0.5),
    ]
    assert_same_rows(ask("review_precision_at_k"), expected_from_reviews)


def test_scores_equal_to_threshold_are_not_flagged(ask):
    one_alert = (1, 1, 1.0, 0.25)
    four_alerts = (4, 2, 0.5, 0.5)
    expected = [
        (1, (TIED + TOP) / 2, *one_alert),
        (2, TIED, *one_alert),
        (5, TIED, *one_alert),
        (10, NORMAL, *four_alerts),
        (20, NORMAL, *four_alerts),
    ]
    assert_same_rows(ask("contamination_sweep"), expected)


def test_evidence_breaks_tie_at_rank_five_by_row_number(ask):
    evidence_df = (
        ask("alert_evidence")
        .filter("nameOrig IN ('top', 'b')")
        .select("nameOrig", "evidence_rank", "row_no")
    )
    row_numbers = {"top": [6, 1, 2, 3, 4], "b": [8, 9, 10]}
    assert_same_rows(
        evidence_df,
        [
            (name, *ranked_row)
            for name in row_numbers
            for ranked_row in enumerate(row_numbers[name], 1)
        ],
    )


def test_review_queue_breaks_tie_at_rank_fifty_by_name(ask):
    first_day = [
        ("top", TOP),
        ("b", TIED),
        ("c", TIED),
        *((f"N{n:03d}", NORMAL) for n in range(47)),
    ]
    expected = [(1, rank, *entry, 0) for rank, entry in enumerate(first_day, 1)]
    assert_same_rows(
        ask("daily_review_queue"),
        [*expected, (2, 1, "a", TIED, 0), (2, 2, "b", TIED, 1)],
    )


def test_alert_patterns(ask):
    flags_by_customer = {
        "top": (1, 0, 0, 0),
        "a": (0, 1, 0, 0),
        "b": (0, 0, 1, 1),
        "c": (0, 0, 0, 0),
    }
    expected = [
        (name, *map(bool, flags), sum(flags))
        for name, flags in flags_by_customer.items()
    ]
    assert_same_rows(ask("alert_patterns").drop("risk_score", "risk_level"), expected)


def test_backtest_of_all_detectors(ask):
    expected = [
        ("FOREST", 4, 2, 0, 0.5, 0.5),
        ("LAYERING", 1, 0, 0, 0.0, 0.0),
        ("SOURCE_FLAG", 1, 1, 1, 1.0, 0.25),
    ]
    expected += [
        (name, 1, 1, 0, 1.0, 0.25) for name in ("SMURFING", "CASHOUT", "BALANCE")
    ]
    assert_same_rows(ask("rule_backtest"), expected)


def test_dashboard_totals(ask):
    cells = {
        tuple(row[:4]): tuple(row[4:]) for row in ask("dashboard_rollup").collect()
    }
    assert cells["---", 0, "ALL", "ALL"] == (528, 501, 6, 709_725)
    assert cells["D--", 2, "ALL", "ALL"] == (11, 2, 0, 220_000)
    assert cells["-TL", 0, "CASH_OUT", "MEDIUM"] == (3, 1, 1, 60_000)
    assert cells["DTL", 1, "UNKNOWN", "UNKNOWN"] == (1, 0, 1, 0)
    assert len(cells) == 1 + 2 + 4 + 4 + 6 + 5 + 5 + 7


def test_truncated_forest_misses_anomalies_isolated_only_by_later_trees(
    spark, tmp_path
):
    forest = [
        (n, *node[1:5], node[5] and (1e5 if n < 25 else 1e3))
        for n in range(50)
        for node in tables.STUMP
    ]
    data_dir = tables.write(tmp_path, wallet_txns=HISTORY, saved_forest=forest)
    score_diff = score(1 + average_path_length(255) / 2) - score(
        1 + average_path_length(255)
    )
    expected = [
        (25, 1, 1, 3 * score_diff / 501, score_diff),
        (50, 4, 4, 0.0, 0.0),
        (100, 4, 4, 0.0, 0.0),
    ]
    assert_same_rows(all_queries()["forest_size_stability"](spark, data_dir), expected)


def test_streaming_risk_levels_use_historical_thresholds(spark, tmp_path, configure):
    configure({STATE_PARTITIONS_SETTING: "1"})
    feed = [
        make_message(1, "a"),
        make_message(2, "N003", amount=1000.0),
        make_message(3, "new", amount=1e6),
        make_message(4, None),
    ]
    data_dir = tables.write(
        tmp_path, wallet_txns=HISTORY, saved_forest=FOREST, txn_feed=feed * 2
    )
    expected = [
        ("a", 11, TIED - NORMAL, 1, "MEDIUM"),
        ("new", 1, TOP - NORMAL, 1, "HIGH"),
    ]
    expected += [("N003", 2, 0.0, 0, "NORMAL")]
    assert_same_rows(all_queries()["stream_risk_alerts"](spark, data_dir), expected)


def test_summary_and_precision_without_alerts(spark, tmp_path):
    data_dir = tables.write(
        tmp_path,
        wallet_txns=[make_txn("A", isFraud=1), make_txn("B")],
        saved_forest=FOREST,
    )
    assert_same_rows(
        all_queries()["risk_summary"](spark, data_dir), [(2, 2, 0, 0, 0, 0, 0.0)]
    )
    assert all(
        all_queries()[name](spark, data_dir).isEmpty()
        for name in ("alert_precision", "precision_at_k")
    )
