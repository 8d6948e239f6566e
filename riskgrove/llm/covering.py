"""Covering LSH: connect 64-bit fingerprints within a Hamming radius, with no false negatives.

See Pagh, "Locality-sensitive hashing without false negatives", SODA 2016. Every bit gets a non-zero
label of ``radius + 1`` bits, and mask ``v`` keeps the bits for which ``label & v`` has odd parity.
The labels of up to ``radius`` bits can't span the label space, so some mask clears all these bits, and
two fingerprints that differ only in those bits hash to the same bucket under that mask.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.errors import ConfigError
from riskgrove.llm.arrays import split_balanced_ranges
from riskgrove.operators.joins import lookup_join
from riskgrove.workspace import materialize

MAX_RADIUS = 5
_MEMBERS_PER_BATCH = 1 << 18


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return ``2^(radius + 1) - 1`` masks that keep the bits in ``fixed_mask``.

    For any ``radius`` other bits, at least one mask clears them all.
    """
    n_masks = 2 ** (radius + 1) - 1
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    # Assign labels round-robin. Starting with single-bit labels keeps the masks' popcounts balanced.
    label_order = sorted(
        np.random.default_rng(0).permutation(n_masks) + 1,
        key=lambda label: label.bit_count() > 1,
    )
    labels = np.resize(label_order, len(free_bits)).tolist()
    return [
        fixed_mask
        | sum(
            1 << bit
            for bit, label in zip(free_bits, labels, strict=True)
            if (label & v).bit_count() % 2
        )
        for v in range(1, n_masks + 1)
    ]


def _sql_array(masks: list[int]) -> str:
    return f"array({', '.join(f'{mask}L' for mask in np.array(masks, np.uint64).view(np.int64))})"


def _build_buckets(fingerprints: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Return the ``members`` of every LSH bucket with at least two distinct fingerprints.

    A bucket larger than ``bucket_size`` is split by a second covering over its masked-out bits, so every
    near-duplicate pair still shares a bucket. At radius 3 that leaves at most 15 free bits, so no bucket
    can exceed 32,768 members.
    """
    masks = covering_masks(radius)
    refined_masks_sql = f"array({', '.join(_sql_array(covering_masks(radius, mask)) for mask in masks)})"
    entries = fingerprints.selectExpr(
        "fingerprint", f"posexplode({_sql_array(masks)}) AS (mask_no, mask)"
    )
    entries = entries.withColumn("bucket", F.expr("fingerprint & mask"))
    oversized = materialize(
        entries.groupBy("mask_no", "bucket")
        .count()
        .filter(F.col("count") > bucket_size),
        "crowded",
    )
    return (
        lookup_join(
            entries,
            oversized,
            ["mask_no", "bucket"],
            spread_by="fingerprint",
            how="left",
        )
        .selectExpr(
            "fingerprint",
            f"explode(IF(count IS NULL, array(mask), {refined_masks_sql}[mask_no])) AS mask",
        )
        .groupBy("mask", F.expr("fingerprint & mask"))
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("members"))
        .filter("size(members) > 1")
        .select("members")
    )


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while (parent[roots] != roots).any():
        parent[roots] = parent[parent[roots]]
        roots = parent[roots]
    parent[nodes] = roots
    return roots


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        parent[np.maximum(left, right)] = np.minimum(left, right)


def _find_spanning_edges(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Return edges linking each bucket member to the first member of its connected component in that bucket."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bits = members.view(np.uint64)
    stops = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    parent, left = indices.copy(), indices
    for offset in range(1, sizes.max()):
        left = left[left + offset < stops[left]]
        matched = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
        _union_sets(parent, matched, matched + offset)
    roots = _find_roots(parent, indices)
    is_non_root = roots != indices
    return pa.record_batch(
        {"one": members[roots[is_non_root]], "other": members[is_non_root]}
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = 1024
) -> DataFrame:
    """Return edges that connect near-duplicate values of ``fingerprint``.

    The edges yield the same connected components as all distinct pairs within Hamming distance ``radius``.
    Each bucket emits fewer edges than it has members. ``bucket_size`` affects load balancing, not the components.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ConfigError(
            f"The radius must lie between 0 and {MAX_RADIUS}, not {radius}."
        )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_balanced_ranges(
                batch["members"].value_lengths().to_numpy(), _MEMBERS_PER_BATCH
            ):
                yield _find_spanning_edges(batch["members"][start:stop], radius)

    return _build_buckets(fingerprints, radius, bucket_size).mapInArrow(
        emit_edges, "one long, other long"
    )
