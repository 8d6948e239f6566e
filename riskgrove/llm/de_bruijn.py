"""Find the repeated part of a corpus's De Bruijn graph and compact it into unitigs.

Every word k-gram is an edge, and every document is a walk. An edge is identified by its source: the
coordinate of its first occurrence. Sources are consecutive along a non-branching path, so a run of
repeated edges is a range in a source document. Splitting these ranges wherever another walk enters or
leaves gives the unitigs in one join, whereas chaining individual edges would take many passes.

A coordinate is ``doc``, ``variant`` and a word position; the first two identify and order documents.
Edges are compared by 64-bit hash, so an occurrence is only a candidate until its words have been verified.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgrove.llm.arrays import (
    CASE_SENSITIVE_TABLE,
    Words,
    split_batches,
    changes,
    concat_ranges,
)
from riskgrove.llm.hashing import window_hashes
from riskgrove.llm.parcels import PAYLOAD_SCHEMA, ShuffleRouter
from riskgrove.operators.joins import lookup_join

BLOCK_BYTES = 4 << 20
_WALKS_SCHEMA = "doc long, variant long, start long, source_doc long, source_variant long, source_start long, n_edges long"
_SOURCE_KEY_COLUMNS = ["source_doc", "source_variant"]
_TILE_EDGES = 128


def _edges(block: pa.RecordBatch, k: int) -> np.ndarray:
    """Return a (hash, routing key, coordinate) record for every edge. All edges in a block share the routing key."""
    words = Words.of(block["text"], CASE_SENSITIVE_TABLE)
    n_edges = np.maximum(words.counts - k + 1, 0)
    edges = np.empty((5, n_edges.sum()), np.int64)
    edges[0] = (
        window_hashes(words, k)
        .take(concat_ranges(words.bounds[:-1], n_edges))
        .view(np.int64)
    )
    edges[2], edges[3] = (
        np.repeat(block[name].to_numpy(), n_edges) for name in ("doc", "variant")
    )
    edges[4] = concat_ranges(np.zeros_like(n_edges), n_edges)
    edges[1] = edges[0:3:2].sum()
    return edges


def _find_duplicate_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of edges that repeat an earlier hash, and their (routing key, coordinate, source) links."""
    order = np.argsort(edges[0])
    is_new_hash = changes(edges[0].take(order))
    repeated = order[~(is_new_hash & np.roll(is_new_hash, -1))]
    repeated = repeated[np.lexsort([edges[row].take(repeated) for row in (4, 3, 2, 0)])]
    is_first = changes(edges[0].take(repeated))
    duplicates = repeated[~is_first]
    sources = repeated[is_first][np.cumsum(is_first)[~is_first] - 1]
    input_order = np.argsort(duplicates)
    links = np.vstack(
        [
            edges[1:].take(duplicates[input_order], axis=1),
            edges[2:].take(sources[input_order], axis=1),
        ]
    )
    return duplicates, links[:, (links[1:4] != links[4:]).any(axis=0)]


def _merge_links_into_walks(links: np.ndarray) -> pa.Table:
    """Merge links with consecutive positions at both ends into walks. Requires all links of each document."""
    links = links[1:, np.lexsort(links[3:0:-1])]
    links = links[:, changes(*links[:3])]
    duplicate, source = links[:3], links[3:]

    # A block-local link points to the first occurrence in that block, which may itself link to an earlier one.
    names = ["doc", "variant", "start"]
    duplicate_table, source_table = (
        pa.table([*coordinates, np.arange(links.shape[1])], [*names, index_column])
        for coordinates, index_column in ((duplicate, "onward"), (source, "link"))
    )
    chained = source_table.join(
        duplicate_table, names, join_type="inner", use_threads=False
    )
    source[:, chained["link"].to_numpy()] = source[:, chained["onward"].to_numpy()]

    indices = np.arange(links.shape[1])
    starts = np.flatnonzero(
        changes(
            *duplicate[:2], *source[:2], duplicate[2] - indices, source[2] - indices
        )
    )
    n_edges = np.diff(starts, append=len(indices))
    return pa.table(
        [*links.take(starts, axis=1), n_edges],
        [*names, *(f"source_{name}" for name in names), "n_edges"],
    )


def find_repeated_walks(texts: DataFrame, k: int, router: ShuffleRouter) -> DataFrame:
    """Return runs of ``n_edges`` edges from ``start`` whose sources are consecutive from ``source_start``.

    Each block of documents is deduplicated map-side and shuffles each distinct edge once. This limits
    skew: an edge shared by all documents sends at most one record per block to its hash partition.
    """

    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, BLOCK_BYTES):
            edges = _edges(block, k)
            duplicates, links = _find_duplicate_edges(edges)
            edges = edges.take(np.delete(np.arange(edges.shape[1]), duplicates), axis=1)
            yield from router.send(edges).to_batches()
            yield from router.send(links, held=True).to_batches()

    payloads = texts.select("doc", "variant", "text").mapInArrow(
        emit_payloads, PAYLOAD_SCHEMA
    )
    return router.deliver(
        router.answer(payloads, lambda edges: _find_duplicate_edges(edges)[1]),
        _merge_links_into_walks,
        _WALKS_SCHEMA,
    )


def unitigs(walks: DataFrame) -> DataFrame:
    """Return maximal repeated paths that no walk enters or leaves midway, as source edge ranges ``[first, stop)``."""
    endpoints_sql = (
        "stack(2, source_start, 1, source_start + n_edges, -1) AS (first, entering)"
    )
    source_window = Window.partitionBy(*_SOURCE_KEY_COLUMNS).orderBy("first")
    return (
        walks.selectExpr(*_SOURCE_KEY_COLUMNS, endpoints_sql)
        .groupBy(*_SOURCE_KEY_COLUMNS, "first")
        .agg(F.sum("entering").alias("entering"))
        .withColumns(
            {
                "stop": F.lead("first").over(source_window),
                "n_repeats": F.sum("entering").over(source_window),
            }
        )
        .filter("n_repeats > 0")
        .drop("entering")
    )


def find_unitig_occurrences(walks: DataFrame, paths: DataFrame) -> DataFrame:
    """Return ``doc``, ``variant``, ``start`` and ``n_edges`` for every unitig occurrence, including the source.

    The range join is binned by source position, so a walk isn't paired with every unitig of a long source.
    """
    bin_sql = f"explode(sequence(source_start DIV {_TILE_EDGES}, (source_start + n_edges - 1) DIV {_TILE_EDGES})) AS tile"
    binned = paths.withColumn("tile", F.expr(f"first DIV {_TILE_EDGES}"))
    repeats = (
        lookup_join(
            walks.selectExpr("*", bin_sql),
            binned,
            [*_SOURCE_KEY_COLUMNS, "tile"],
            spread_by="doc, variant, start",
        )
        .filter("first >= source_start AND first < source_start + n_edges")
        .selectExpr(
            "doc",
            "variant",
            "start + first - source_start AS start",
            "stop - first AS n_edges",
        )
    )
    return repeats.union(
        paths.selectExpr(*_SOURCE_KEY_COLUMNS, "first", "stop - first")
    )
