"""Vectorized XXH64 hashing of short phrases, compatible with Spark's ``xxhash64``."""

import numpy as np
import xxhash

from riskgrove.llm.arrays import Words

SEED = 42
# The five primes of the XXH64 specification.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
# XXH64 processes inputs of at least this length in stripes, where calling the xxhash library is worth the overhead.
_STRIPE_BYTES = 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def avalanche(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 finalizer, a bijection on 64-bit integers in which every input bit affects every output bit."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 33)) * _PRIME_2
    values = (values ^ (values >> 29)) * _PRIME_3
    return values ^ (values >> 32)


def hash_phrases(
    words: Words, word_starts: np.ndarray, word_stops: np.ndarray
) -> np.ndarray:
    """Return the unsigned hash of each word range ``[start, stop)``, with the words joined by single spaces."""
    data = words.data.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts = words.starts[word_starts]
    ends = words.starts[word_stops] - 1
    sizes = ends - starts

    state = sizes.view(np.uint64) + (_PRIME_5 + np.uint64(SEED))
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        rows = np.flatnonzero(sizes >= offset + 8)
        lane = (
            _rotate_left(uint64_view[starts[rows] + offset] * _PRIME_2, 31) * _PRIME_1
        )
        state[rows] = _rotate_left(state[rows] ^ lane, 27) * _PRIME_1 + _PRIME_4
    tail = uint64_view[ends - (sizes & 7)]
    rows = np.flatnonzero((sizes & 4) > 0)
    state[rows] = (
        _rotate_left(state[rows] ^ ((tail[rows] & 0xFFFFFFFF) * _PRIME_1), 23)
        * _PRIME_2
        + _PRIME_3
    )
    tail[rows] >>= 32
    for offset in range(3):
        rows = np.flatnonzero((sizes & 3) > offset)
        state[rows] = (
            _rotate_left(
                state[rows] ^ (((tail[rows] >> 8 * offset) & 0xFF) * _PRIME_5), 11
            )
            * _PRIME_1
        )
    hashes = avalanche(state)

    rows = np.flatnonzero(sizes >= _STRIPE_BYTES)
    spans = zip(starts[rows].tolist(), ends[rows].tolist(), strict=True)
    hashes[rows] = np.fromiter(
        (xxhash.xxh64_intdigest(data[start:end], SEED) for start, end in spans),
        np.uint64,
    )
    return hashes


def hash_words(words: Words) -> np.ndarray:
    """Return the unsigned hash of every word."""
    indices = np.arange(len(words))
    return hash_phrases(words, indices, indices + 1)


def window_hashes(words: Words, width: int) -> np.ndarray:
    """Return a polynomial hash of the ``width``-word window starting at each word.

    Hashes of windows that extend past the end of a text are meaningless.
    """
    word_hashes = np.concatenate([hash_words(words), np.zeros(width, np.uint64)])
    hashes = np.zeros(len(words), np.uint64)
    for offset in range(width):
        hashes *= _PRIME_5
        hashes += word_hashes[offset : offset + len(words)]
    return hashes
