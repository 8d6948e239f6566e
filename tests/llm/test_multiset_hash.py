"""Tests that fingerprints depend only on the multiset of paragraphs and can be updated without the full text."""

import struct
from hashlib import shake_128

import pytest

from riskgrove.llm.multiset_hash import (
    LANES,
    fingerprint,
    dice_similarity,
    update_fingerprint,
)
from riskgrove.workspace import local_table
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    sort_rows,
    random_text,
    collect_sorted,
)


def reference_fingerprint(text: str | None) -> bytes:
    digests = [
        shake_128(line.encode()).digest(LANES)
        for line in (text or "").split("\n")
        if line
    ]
    return struct.pack(
        f"<{LANES}I",
        *(
            sum(2 * digest[lane] - 255 for digest in digests) % 2**32
            for lane in range(LANES)
        ),
    )


def lines(seeds) -> str:
    return "\n".join(random_text(seed, 8) for seed in seeds)


def test_edge_cases_match_reference(spark):
    rows = [*edge_case_rows(), (1, lines(range(5000)))]
    fingerprints_df = documents(spark, rows).withColumn("sum", fingerprint("text"))
    assert collect_sorted(fingerprints_df, "doc_id", "sum") == sort_rows(
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\na\nb", "a\nb\n" + "c\n" * 2**16]
    fingerprints_df = (
        documents(spark, list(enumerate(texts)))
        .orderBy("doc_id")
        .select(fingerprint("text"))
    )
    original, reordered, *others = (row[0] for row in fingerprints_df.collect())
    assert original == reordered and len({original, *others}) == 4


def test_incremental_update_matches_recomputed_fingerprint(spark):
    edits = [
        ("a\nb\nc", "d\na", "b", "a\na\nc\nd"),
        ("a", None, "a", ""),
        (None, "a", None, "a"),
    ]
    rows = [
        (original_text and reference_fingerprint(original_text), *rest)
        for original_text, *rest in edits
    ]
    edits_df = local_table(
        spark, rows, "stored binary, inserted string, deleted string, after string"
    )
    for actual, edited_text in edits_df.select(
        update_fingerprint("stored", "inserted", "deleted"), "after"
    ).collect():
        assert actual == reference_fingerprint(edited_text)


def test_dice_similarity_estimates_paragraph_overlap(spark):
    pairs = [
        (n / 100, lines(range(100)), lines(range(100 - n, 200 - n)))
        for n in (0, 25, 50, 75, 99, 100)
    ]
    pairs += [(1.0, "", None), (0.0, "", "a")]
    pairs_df = local_table(spark, pairs, "share double, one string, other string")
    for overlap, estimate in pairs_df.select(
        "share", dice_similarity(fingerprint("one"), fingerprint("other"))
    ).collect():
        assert estimate == pytest.approx(overlap, abs=0.2)
        assert 0 <= estimate <= 1 and (estimate == 1) == (overlap == 1)
