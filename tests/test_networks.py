"""Tests that compare the graph jobs with in-memory reference implementations."""

import logging
import math
import re
from collections import Counter, defaultdict

import pytest

from riskgrove.operators import networks
from riskgrove.plans.patterns import queries
from tests import tables
from tests.compare import assert_same_rows
from tests.tables import make_df, make_txn


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def load_transfers_and_fraudsters(data_dir):
    history = tables.read(data_dir, "wallet_txns")
    two_party_txns = [
        row for row in history if len({row["nameOrig"], row["nameDest"]} - {None}) == 2
    ]
    transfers = [row for row in two_party_txns if row["type"] == "TRANSFER"]
    return transfers, {row["nameOrig"] for row in history if row["isFraud"]}


def test_connected_components_match_reference(spark, data_dir):
    transfers, fraudsters = load_transfers_and_fraudsters(data_dir)
    components = {}
    for row in transfers:
        merged = set().union(
            *(
                components.get(name, {name})
                for name in (row["nameOrig"], row["nameDest"])
            )
        )
        components |= dict.fromkeys(merged, merged)
    expected = [
        (name, min(members), len(members), len(members & fraudsters))
        for name, members in components.items()
    ]
    assert_same_rows(queries.transfer_networks(spark, data_dir), expected)


def test_connected_components_converge_quickly_on_long_chain(spark, caplog):
    caplog.set_level(logging.INFO, logger="riskgrove")
    chain_df = spark.range(2000).selectExpr(
        "format_string('%05d', id) AS payer", "format_string('%05d', id + 1) AS payee"
    )
    assert [
        row["count"]
        for row in networks.find_connected_accounts(chain_df)
        .groupBy("leader")
        .count()
        .collect()
    ] == [2001]
    assert int(re.search(r"settled after (\d+) passes", caplog.text)[1]) < 25


def test_layering_trace_matches_reference(spark, data_dir):
    transfers, _ = load_transfers_and_fraudsters(data_dir)
    visited, frontier, hops = (
        {},
        {(row["nameDest"], row["step"]) for row in transfers if row["isFraud"]},
        1,
    )
    while frontier:
        visited |= dict.fromkeys(frontier, hops)
        successors = {
            (row["nameDest"], row["step"])
            for name, step in frontier
            for row in transfers
            if row["nameOrig"] == name and row["step"] >= step
        }
        frontier, hops = successors - visited.keys(), hops + 1
    visits_by_account = defaultdict(list)
    for (name, step), n_hops in visited.items():
        visits_by_account[name].append((n_hops, step))
    expected = [
        (name, *map(min, zip(*visits, strict=True)))
        for name, visits in visits_by_account.items()
    ]
    assert_same_rows(queries.layering_trace(spark, data_dir), expected)


def test_longer_path_with_earlier_arrival_reaches_more_accounts(spark):
    edges = [("F", "B", 50, 1), ("F", "A", 10, 1), ("A", "B", 10, 0)]
    edges += [("B", "C", 20, 0), ("C", "F", 30, 0), ("C", "D", 19, 0)]
    rows = [
        make_txn(payer, payee, "TRANSFER", step=step, isFraud=is_fraud)
        for payer, payee, step, is_fraud in edges
    ]
    assert_same_rows(
        networks.trace_fraud(make_df(spark, rows)),
        [("A", 1, 10), ("B", 1, 10), ("C", 3, 20), ("F", 4, 30)],
    )


def test_fraud_exposure_matches_reference(spark, data_dir):
    transfers, fraudsters = load_transfers_and_fraudsters(data_dir)
    valid_transfers = [row for row in transfers if 0 < (row["amount"] or 0) < math.inf]
    edges = [
        (row["nameOrig"], row["nameDest"], row["amount"]) for row in valid_transfers
    ]
    accounts = {name for edge in edges for name in edge[:2]}
    sources = accounts & fraudsters
    total_sent = Counter()
    for payer, _, amount in edges:
        total_sent[payer] += amount
    exposure = {name: (name in sources) / len(sources) for name in accounts}
    for _ in range(20):
        restart_mass = sum(
            score * (0.15 if total_sent[name] else 1)
            for name, score in exposure.items()
        )
        next_exposure = {
            name: (name in sources) * restart_mass / len(sources) for name in accounts
        }
        for payer, payee, amount in edges:
            next_exposure[payee] += 0.85 * exposure[payer] * amount / total_sent[payer]
        exposure = next_exposure
    expected = [(name, name in sources, score) for name, score in exposure.items()]
    assert_same_rows(queries.fraud_exposure_rank(spark, data_dir), expected)


def test_no_exposure_without_sources(spark):
    exposure_df = networks.compute_fraud_exposure(
        make_df(spark, [make_txn("A", "B", "TRANSFER")])
    )
    assert_same_rows(exposure_df, [("A", False, 0.0), ("B", False, 0.0)])


def test_sources_without_outgoing_transfers_retain_all_exposure(spark):
    rows = [make_txn("A", "B", "TRANSFER"), make_txn("B", "shop", isFraud=1)]
    assert_same_rows(
        networks.compute_fraud_exposure(make_df(spark, rows), iterations=3),
        [("A", False, 0.0), ("B", True, 1.0)],
    )


def test_finds_cycles_through_high_degree_hub(spark, as_if_large):
    spokes_df = spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, concat('in', id), 'hub') AS nameOrig",
        "IF(id % 2 = 0, 'hub', concat('out', id)) AS nameDest",
        "9D AS amount",
    )
    back_edges_df = make_df(
        spark, [make_txn("out1", "in0", amount=4), make_txn("out3", "hub", amount=20)]
    ).select(*spokes_df.columns)
    assert_same_rows(
        networks.find_cycles(
            spokes_df.union(back_edges_df).selectExpr("*", "'TRANSFER' AS type")
        ),
        [("hub", "out1", "in0", 3, 4.0), ("hub", "out3", "out3", 2, 9.0)],
    )
