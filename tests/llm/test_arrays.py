"""Test vectorized word splitting and hashing against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from riskgrove.llm.arrays import (
    CASE_SENSITIVE_TABLE,
    Words,
    split_batches,
    split_balanced_ranges,
)
from riskgrove.llm.hashing import hash_words

TEXTS = st.lists(
    st.text(st.sampled_from("ab \t\n\x0bÉ語\x00"), max_size=20), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    words = Words.of(
        pa.array(["skipped", *texts], pa.string())[1:], CASE_SENSITIVE_TABLE
    )
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    vocabulary, word_ids = words.numbered()
    assert vocabulary.take(word_ids).to_pylist() == sum(expected, [])
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.joined(np.ones(len(words), bool)).to_pylist() == [
        " ".join(tokens) for tokens in expected
    ]


def test_hashes_match_xxh64_across_word_lengths():
    words = [("aé0Z" * 20)[:length] for length in range(1, 70)] + [
        "q" * length for length in range(1, 40)
    ]
    hashes = hash_words(Words.of(pa.array([" ".join(words)]), CASE_SENSITIVE_TABLE))
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(word.encode(), 42) for word in words
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=30), st.integers(1, 60))
def test_balanced_ranges_cover_each_item_once(sizes, limit):
    ranges = split_balanced_ranges(np.array(sizes, np.int64), limit)
    assert [item for start, stop in ranges for item in range(start, stop)] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[start : stop - 1]) <= limit for start, stop in ranges)


def test_split_batches_keeps_texts_intact():
    texts = ["", "long" * 100, "", "short"]
    batches = list(split_batches([pa.record_batch({"text": texts})], 10))
    assert (
        len(batches) > 1
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )
