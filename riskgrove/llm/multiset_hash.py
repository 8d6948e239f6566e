"""Incremental fingerprints of texts as multisets of paragraphs, updatable without the original text.

Every paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo 2^32
(Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997). The sum is order-independent,
and a paragraph is inserted or deleted by adding or subtracting its vector.

The vectors' entries are small and centred on zero, so the sums are also random projections: their
inner product estimates how many paragraphs two texts share. Different multisets collide by chance
with probability 2^-1024, but the fingerprints aren't designed to resist adversarial collisions.

A paragraph is a non-empty line, with no normalization applied. All functions work row by row, so
duplicate rows produce duplicate results and empty input returns no rows.
"""

from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgrove.llm.arrays import binary_array, flatten_bytes
from riskgrove.llm.corpus import sanitize_text

LANES = 128
FINGERPRINT_BYTES = 4 * LANES
_PARAGRAPHS_PER_BATCH = 4096


def _lane_sums(texts: pa.Array) -> np.ndarray:
    lanes = np.zeros((len(texts), LANES), "<i4")
    for total, text in zip(lanes, texts.cast(pa.large_binary()), strict=True):
        paragraphs = [line for line in text.as_py().split(b"\n") if line]
        for start in range(0, len(paragraphs), _PARAGRAPHS_PER_BATCH):
            batch = paragraphs[start : start + _PARAGRAPHS_PER_BATCH]
            digests = np.frombuffer(
                b"".join([shake_128(paragraph).digest(LANES) for paragraph in batch]),
                np.uint8,
            )
            # Map each byte b to the odd number 2b - 255 to centre the values on zero.
            total += 2 * digests.reshape(-1, LANES).sum(
                axis=0, dtype=np.int32
            ) - 255 * len(batch)
    return lanes


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    return binary_array(
        lanes.ravel(), np.arange(len(lanes) + 1) * FINGERPRINT_BYTES
    ).cast(pa.binary())


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(pc.fill_null(fingerprints, bytes(FINGERPRINT_BYTES)))
    if (np.diff(offsets) != FINGERPRINT_BYTES).any():
        raise ValueError(f"A fingerprint has {FINGERPRINT_BYTES} bytes")
    return data.view("<i4").reshape(-1, LANES)


def fingerprint(text: Column | str) -> Column:
    """Compute the binary fingerprint of a full text of any length. Null or empty text hashes to all zeros."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return _pack_lanes(_lane_sums(texts))

    return F.arrow_udf(compute_fingerprints, "binary")(sanitize_text(text))


def update_fingerprint(
    stored: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update a stored fingerprint by adding the paragraphs in ``inserted`` and removing those in ``deleted``.

    A null in any argument means no paragraphs. Deleting a paragraph that isn't present yields a
    fingerprint that matches no text until that paragraph is inserted.
    """

    def apply_edits(
        fingerprints: pa.Array, additions: pa.Array, removals: pa.Array
    ) -> pa.Array:
        return _pack_lanes(
            _unpack_lanes(fingerprints) + _lane_sums(additions) - _lane_sums(removals)
        )

    return F.arrow_udf(apply_edits, "binary")(
        stored, sanitize_text(inserted), sanitize_text(deleted)
    )


def dice_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the paragraph overlap of two texts from their fingerprints, as a Dice coefficient from 0 to 1.

    The result is exactly 1 for equal fingerprints, and otherwise has a standard error below 0.09.
    A null fingerprint is treated as that of an empty text.
    """

    def estimate_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        a = _unpack_lanes(left_batch).astype(np.float64)
        b = _unpack_lanes(right_batch).astype(np.float64)
        squared_distance = np.square(a - b).sum(axis=1)
        sum_of_squares = (a * a + b * b).sum(axis=1)
        return pa.array(
            np.maximum(1 - squared_distance / np.maximum(sum_of_squares, 1), 0)
        )

    return F.arrow_udf(estimate_similarity, "double")(left, right)
