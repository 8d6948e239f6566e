"""Connected components of a graph represented as an edge list."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.functions import sql
from riskgrove.operators.joins import lookup_join
from riskgrove.workspace import materialize

log = logging.getLogger(__name__)


def _choose_representatives(edges: DataFrame) -> DataFrame:
    """Choose each node's representative (``leader``): the node with the lowest hash among itself and its neighbours."""
    src, dst = (
        sql.struct(lot=f"xxhash64({endpoint})", name=endpoint)
        for endpoint in ("one", "other")
    )
    candidates = edges.selectExpr(
        "explode(array(one, other)) AS node", f"least({src}, {dst}) AS choice"
    )
    return candidates.groupBy("node").agg(F.expr("min(choice).name AS leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint, opposite_endpoint in (("one", "other"), ("other", "one")):
        edges = lookup_join(
            edges,
            representatives.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            spread_by=opposite_endpoint,
        )
    return (
        edges.filter("one_leader != other_leader")
        .selectExpr(
            "least(one_leader, other_leader) AS one",
            "greatest(one_leader, other_leader) AS other",
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in the two columns of ``edges`` with its component's representative (``leader``).

    Each iteration maps a node to the lowest-hash node in its neighbourhood and contracts the edges onto
    these representatives (Boegeholz, Brand and Todor, "In-database connected component analysis",
    ICDE 2020). The graph shrinks by a constant factor, so even a long chain converges in few iterations.
    """
    mappings = []
    edges = materialize(edges.toDF("one", "other").distinct(), "links")
    while not edges.isEmpty():
        mappings.append(materialize(_choose_representatives(edges), "leaders"))
        edges = materialize(_contract_edges(edges, mappings[-1]), "links")
    log.info("Components settled after %d passes", len(mappings))

    # Compose the mappings in reverse, starting from the last and smallest, to resolve each node's final representative.
    components = mappings.pop() if mappings else edges.toDF("node", "leader")
    for representatives in reversed(mappings):
        joined = lookup_join(
            representatives,
            components.toDF("leader", "successor"),
            ["leader"],
            spread_by="node",
            how="left",
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(successor, leader) AS leader"),
            "leaders",
        )
    return components
