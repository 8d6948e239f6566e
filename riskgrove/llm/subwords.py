"""Hashed character n-grams within words (Bojanowski et al., "Enriching word vectors with subword information")."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskgrove.llm.arrays import SPACE, sizes_to_offsets, flatten_bytes, wrap_strings

NO_SUBWORD = 0
# Fibonacci hashing multiplier: the odd number nearest to 2^32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B9)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated code points and per-text offsets."""
    data, _ = flatten_bytes(wrap_strings(texts, b" ", b" "))
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return codes, sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 2)


def subword_buckets(
    codes: np.ndarray, ngram_lengths: range, hash_bits: int
) -> list[np.ndarray]:
    """For each n-gram length, return the hash bucket of the n-gram starting at each character.

    An n-gram may include its word's leading or trailing space. One that extends further maps to ``NO_SUBWORD``.
    """
    size = len(codes)
    codes = np.concatenate([codes, np.full(ngram_lengths.stop, SPACE, np.uint32)])
    in_word = codes != SPACE
    hashes = np.ones(size, np.uint32)
    valid = in_word[:size]
    buckets = []
    for offset in range(ngram_lengths.stop - 1):
        hashes = (hashes ^ (hashes >> 15) ^ codes[offset : offset + size]) * _MULTIPLIER
        if offset == 1:
            valid = valid | in_word[1 : 1 + size]
        elif offset > 1:
            valid = valid & in_word[offset - 1 : offset - 1 + size]
        if offset + 1 in ngram_lengths:
            buckets.append(np.maximum(hashes >> (32 - hash_bits), 1) * valid)
    return buckets
