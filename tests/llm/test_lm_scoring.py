"""Tests for distributed context-tree weighting against a reference implementation that uses exact fractions."""

import math
import re
from collections import Counter
from fractions import Fraction
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskgrove.errors import ConfigError
from riskgrove.llm.lm_scoring import score_texts
from riskgrove.llm.queries import context_tree_scores
from tests.llm.corpora import EDGE_CASE_TEXTS, edge_case_rows, documents, random_text


def decisions(text: str | None, depth: int) -> list[tuple]:
    """Return (preceding bits in the byte, context, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    bits_with_context = [
        (f"{data[pos]:08b}", data[pos - depth : pos][::-1])
        for pos in range(depth, len(data))
    ]
    return [
        (bits[:i], context, bits[i])
        for bits, context in bits_with_context
        for i in range(8)
    ]


def weighted(events: list[tuple]) -> Fraction:
    kt_estimate, counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
    if not events or not events[0][0]:
        return kt_estimate
    preceding_bytes = {context[0] for context, _ in events}
    children = (
        [(context[1:], bit) for context, bit in events if context[0] == byte]
        for byte in preceding_bytes
    )
    return (kt_estimate + math.prod(map(weighted, children))) / 2


def reference_scores(train_texts: list, texts: list, depth: int) -> list[float]:
    train_events = [
        decision for text in train_texts for decision in decisions(text, depth)
    ]

    @cache
    def log_prob(bit_prefix: str, context: bytes, bit: str) -> float:
        events = [event[1:] for event in train_events if event[0] == bit_prefix]
        return math.log10(weighted([*events, (context, bit)]) / weighted(events))

    return [
        sum(log_prob(*decision) for decision in decisions(text, depth))
        for text in texts
    ]


def reference_baseline(train_texts: list, texts: list) -> list[tuple]:
    def tokenize(text):
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    denominator = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(counts[t] > 0 for t in tokens),
            total,
            sum(math.log10((counts[t] + 1) / denominator) for t in tokens),
        )
        for tokens in map(tokenize, texts)
    ]


@pytest.mark.parametrize("depth, broadcast_bytes", [(0, 0), (3, 300)])
def test_scores_match_reference(spark, depth, broadcast_bytes):
    train_texts = [random_text(seed, 12, vocabulary=4) for seed in range(4)] + [
        "",
        None,
        "Été w1",
        "Été w1",
    ]
    texts = [*train_texts, *EDGE_CASE_TEXTS, random_text(9, 30, vocabulary=6)]
    docs = documents(spark, list(enumerate(texts)))
    rows = (
        score_texts(docs, F.col("doc_id") >= len(train_texts), depth, broadcast_bytes)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        reference_scores(train_texts, texts, depth), rel=1e-8
    )
    for row, expected in zip(rows, reference_baseline(train_texts, texts), strict=True):
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == pytest.approx(expected, rel=1e-12)


def test_joins_do_not_broadcast_corpus_sized_tables(spark, configure, recorded):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    docs = documents(spark, [(doc_id, random_text(doc_id, 50)) for doc_id in range(20)])
    with recorded() as metrics:
        assert (
            len(
                score_texts(
                    docs, F.col("doc_id") >= 15, depth=2, broadcast_bytes=300
                ).collect()
            )
            == 20
        )
    assert "Join" in metrics.plans and "BroadcastExchange" not in metrics.plans


def test_untrained_model_scores_eight_bits_per_byte(spark):
    rows = score_texts(
        documents(spark, edge_case_rows()), F.lit(None).cast("boolean"), depth=1
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert {
        (row.held_out, row.n_known, row.train_tokens, row.base_score) for row in rows
    } == {(True, 0, 0, 0)}
    assert [row.bits_per_byte for row in rows] == pytest.approx([8] * len(rows))


def test_empty_table_and_depth_out_of_range(spark):
    assert score_texts(documents(spark, []), F.lit(False), depth=1).count() == 0
    with pytest.raises(ConfigError):
        score_texts(documents(spark, []), F.lit(False), depth=7)


def test_query_matches_baseline_and_compresses_held_out_text(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = context_tree_scores(spark, small_dir).orderBy("doc_id").collect()
    train_texts = [
        text for text, row in zip(texts, rows, strict=True) if not row.held_out
    ]
    for row, expected in zip(rows, reference_baseline(train_texts, texts), strict=True):
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == pytest.approx(expected, rel=1e-12)
    held_out_scores = sorted(row.bits_per_byte for row in rows if row.held_out)
    assert held_out_scores[len(held_out_scores) // 2] < 3
