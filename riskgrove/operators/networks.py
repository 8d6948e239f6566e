"""Graph analysis of account transfers: connected components, fraud tracing, exposure and cycle detection.

Iterative algorithms run to completion, checkpoint each iteration to shared storage, and salt
high-degree accounts to avoid join skew.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.functions import sql
from riskgrove.functions.numbers import is_positive
from riskgrove.operators.components import connected_components
from riskgrove.operators.joins import lookup_join, filter_by_keys, repeated_join
from riskgrove.operators.profiles import fraudulent_customers
from riskgrove.operators.rules import transfers_between_accounts
from riskgrove.schema import CUSTOMER, RECEIVER
from riskgrove.workspace import checkpoint_and_measure, materialize

log = logging.getLogger(__name__)


def _select_transfers(transactions: DataFrame, *columns: str) -> DataFrame:
    return transfers_between_accounts(transactions).selectExpr(
        f"{CUSTOMER} AS payer", f"{RECEIVER} AS payee", *columns
    )


def _aggregate_flows(transactions: DataFrame) -> DataFrame:
    """Sum the finite, positive transfer amounts for each payer-payee pair."""
    valid_transfers = _select_transfers(transactions, "amount").filter(
        is_positive("amount")
    )
    return materialize(
        valid_transfers.groupBy("payer", "payee").agg(F.sum("amount").alias("amount")),
        "flows",
    )


def _join_payer_and_payee(
    edges: DataFrame, accounts: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Join a column of ``accounts`` onto each edge as ``payer_<column>`` and ``payee_<column>``."""
    for endpoint, other_endpoint in (("payer", "payee"), ("payee", "payer")):
        lookup = accounts.selectExpr(
            f"account AS {endpoint}", f"{column} AS {endpoint}_{column}"
        )
        edges = lookup_join(edges, lookup, [endpoint], other_endpoint, how)
    return edges


def _fraud_accounts(transactions: DataFrame) -> DataFrame:
    return fraudulent_customers(transactions).selectExpr(
        f"{CUSTOMER} AS account", "true AS sent_fraud"
    )


def find_connected_accounts(edges: DataFrame) -> DataFrame:
    """Label each account with the ``leader`` of its connected component in the ``payer``-``payee`` graph."""
    return connected_components(edges.select("payer", "payee")).toDF(
        "account", "leader"
    )


def find_transfer_networks(transactions: DataFrame) -> DataFrame:
    """Return each account's transfer network (labelled by its lowest account ID), size and fraud sender count."""
    members = find_connected_accounts(_select_transfers(transactions))
    network_stats = (
        members.join(_fraud_accounts(transactions), "account", "left")
        .groupBy("leader")
        .agg(
            F.min("account").alias("network"),
            F.count("*").alias("network_size"),
            F.count("sent_fraud").alias("n_fraud_senders"),
        )
    )
    return lookup_join(members, network_stats, ["leader"], spread_by="account").drop(
        "leader"
    )


def trace_fraud(transactions: DataFrame) -> DataFrame:
    """Find accounts reachable from fraudulent transfers in time order, with their minimum hops and earliest step.

    Runs a breadth-first search, one hop per iteration. An account is expanded only if it is reached at an
    earlier step than in any previous iteration, since a later arrival by a longer path can't reach anything
    new. Each iteration materializes only its own arrivals, and all are aggregated once at the end.
    """
    transfers = _select_transfers(transactions, "step", "isFraud")

    def get_earliest_arrivals(edges: DataFrame, hops: int) -> DataFrame:
        earliest = edges.groupBy(F.expr("payee AS account")).agg(
            F.min("step").alias("first_step")
        )
        return materialize(earliest.withColumn("hops", F.lit(hops)), "arrivals")

    frontier = visited = get_earliest_arrivals(transfers.filter("isFraud = 1"), 1)
    out_edges = materialize(
        transfers.selectExpr("payer AS account", "payee", "step").distinct(),
        "transfers",
    )
    with repeated_join(
        out_edges, ["account"], spread_by="payee, step"
    ) as join_out_edges:
        for hops in count(2):
            arrivals = get_earliest_arrivals(
                join_out_edges(frontier).filter("step >= first_step"), hops
            )
            if arrivals.isEmpty():
                break
            prior_arrivals = filter_by_keys(visited, arrivals, ["account"]).selectExpr(
                "account AS known", "first_step AS since"
            )
            frontier = arrivals.join(
                prior_arrivals,
                F.expr("account = known AND first_step >= since"),
                "left_anti",
            )
            visited = visited.union(arrivals)
    log.info("Trails ended after %d hops", hops - 1)
    return visited.groupBy("account").agg(
        F.min("hops").alias("min_hops"), F.min("first_step").alias("first_step")
    )


def _get_flow_accounts(flows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each account in ``flows`` with its total ``sent`` and an ``is_source`` flag for fraud senders."""
    return (
        flows.selectExpr("stack(2, payer, amount, payee, 0D) AS (account, amount)")
        .groupBy("account")
        .agg(F.sum("amount").alias("sent"))
        .join(_fraud_accounts(transactions), "account", "left")
        .selectExpr("account", "sent", "sent_fraud IS NOT NULL AS is_source")
    )


def _compute_transition_weights(
    flows: DataFrame, accounts: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition weight (``share``) and whether its payee has outgoing edges (``goes_on``)."""
    return _join_payer_and_payee(
        flows, accounts.filter("sent > 0"), "sent", how="left"
    ).selectExpr(
        "payer AS account",
        "payee",
        f"{sql.number(damping)} * (amount / payer_sent) AS share",
        "payee_sent IS NOT NULL AS goes_on",
    )


def _sum_incoming_exposure(edges_with_exposure: DataFrame) -> DataFrame:
    return edges_with_exposure.groupBy(F.expr("payee AS account")).agg(
        F.expr("sum(exposure * share) AS exposure")
    )


def compute_fraud_exposure(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute personalised PageRank weighted by transfer amount, restarting at fraud senders.

    Mass that reaches a dangling node (an account with no outgoing edges) only returns to the sources. All
    iterations but the last therefore use just the edges between paying accounts, a small part of the graph.
    """
    flows = _aggregate_flows(transactions)
    accounts = materialize(_get_flow_accounts(flows, transactions), "accounts")
    sources = materialize(accounts.filter("is_source"), "sources")
    n_sources, non_dangling_fraction = sources.selectExpr(
        "count(*)", "avg(int(sent > 0))"
    ).first()
    if not n_sources:
        return accounts.selectExpr("account", "is_source", "0D AS exposure")
    weights = materialize(
        _compute_transition_weights(flows, accounts, damping), "shares"
    )

    def distribute_to_sources(mass: float) -> DataFrame:
        return sources.selectExpr(
            "account", f"{sql.number(mass / n_sources)} AS exposure"
        )

    # An account may have two rows in ``exposures``: its incoming exposure and its share of the restart mass.
    exposures = distribute_to_sources(1.0)
    restart_mass = 1 - damping * non_dangling_fraction
    with repeated_join(
        weights.filter("goes_on"), ["account"], spread_by="payee"
    ) as join_weights:
        for _ in range(iterations - 1):
            incoming, incoming_mass = checkpoint_and_measure(
                _sum_incoming_exposure(join_weights(exposures)), F.sum("exposure")
            )
            exposures = incoming.union(distribute_to_sources(restart_mass))
            restart_mass = 1 - damping * (
                (incoming_mass or 0.0) + restart_mass * non_dangling_fraction
            )

    final_incoming = _sum_incoming_exposure(
        lookup_join(weights, exposures, ["account"], spread_by="payee")
    )
    exposure_expr = f"coalesce(exposure, 0) + IF(is_source, {sql.number(restart_mass / n_sources)}, 0)"
    return accounts.join(final_incoming, "account", "left").selectExpr(
        "account", "is_source", f"{exposure_expr} AS exposure"
    )


def _find_two_cycles(flows: DataFrame) -> DataFrame:
    return (
        flows.groupBy(
            F.least("payer", "payee").alias("first"),
            F.greatest("payer", "payee").alias("second"),
        )
        .agg(F.count("*").alias("n_legs"), F.min("amount").alias("amount"))
        .filter("n_legs = 2")
        .selectExpr(
            "array(first, second, second) AS circle", "2 AS n_accounts", "amount"
        )
    )


def _find_three_cycles(flows: DataFrame) -> DataFrame:
    """Find directed three-account cycles, searching only from each cycle's lowest-degree account (the ``pivot``).

    This avoids the cross product of a hub's payers and payees while still finding every cycle
    exactly once (Suri and Vassilvitskii, "Counting triangles and the curse of the last reducer", WWW 2011).
    """
    intermediaries = (
        flows.selectExpr("stack(2, payer, true, payee, false) AS (account, pays)")
        .groupBy("account")
        .agg(
            F.count("*").alias("degree"), F.expr("min(pays) != max(pays) AS does_both")
        )
        .filter("does_both")
        .selectExpr("account", "struct(degree, xxhash64(account), account) AS rank")
    )
    ranked = _join_payer_and_payee(flows, materialize(intermediaries, "relays"), "rank")
    edges = materialize(
        ranked.selectExpr(
            "payer", "payee", "amount", "payer_rank < payee_rank AS rises"
        ),
        "legs",
    )
    out_edges = edges.filter("rises").selectExpr(
        "payer AS pivot", "payee AS payer", "amount AS amount_out"
    )
    in_edges = edges.filter("NOT rises").selectExpr(
        "payee AS pivot", "payer AS payee", "amount AS amount_in"
    )
    # Both sides of each join come directly from a shuffle, so adaptive query execution handles the skew.
    triangles = out_edges.join(in_edges, "pivot").join(edges, ["payer", "payee"])
    return triangles.selectExpr(
        "least(array(pivot, payer, payee), array(payer, payee, pivot), array(payee, pivot, payer)) AS circle",
        "3 AS n_accounts",
        "least(amount_out, amount, amount_in) AS amount",
    )


def find_cycles(transactions: DataFrame) -> DataFrame:
    """Find directed cycles of two or three accounts, each with its minimum edge amount."""
    flows = _aggregate_flows(transactions)
    cycles = _find_two_cycles(flows).union(_find_three_cycles(flows))
    return cycles.selectExpr(
        "circle[0] AS first_account",
        "circle[1] AS second_account",
        "circle[2] AS last_account",
        "n_accounts",
        "amount AS circled_amount",
    )
