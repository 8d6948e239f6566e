"""Test suffix array search against a brute-force n-gram reference implementation."""

import re
from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskgrove.llm.decontamination import compute_contamination, drop_contaminated
from riskgrove.llm.suffix_array import build_suffix_array
from riskgrove.workspace import local_table
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    sort_rows,
    random_text,
    collect_sorted,
)


def split_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def benchmark(spark, items):
    return local_table(spark, items, "item_id long, text string")


def reference_contamination(rows, items, window=13) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if matched_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    item_ids |= matched_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, item_ids)),
                20 * len(hit_positions) >= max(len(words), 1),
            )
        )
    return sort_rows(results)


def summary(result_df) -> list[tuple]:
    return collect_sorted(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 350])
def test_finds_dense_overlaps_and_longest_matches(spark, block_bytes):
    rows = [(i, random_text(i, i, vocabulary=3)) for i in range(80)]
    items = [(i, random_text(100 + i, 4 + 2 * i, vocabulary=3)) for i in range(14)]
    result_df = compute_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        window=6,
        block_bytes=block_bytes,
    ).cache()
    assert summary(result_df) == reference_contamination(rows, items, window=6)

    for row in result_df.collect():
        assert (row.longest is None) == (row.n_hit == 0)
        if match := row.longest:
            doc_words, item_words = split_words(rows[row.doc_id][1]), split_words(
                items[int(match.item_id)][1]
            )
            assert (
                doc_words[match.doc_start :][: match.n_words]
                == item_words[match.item_start :][: match.n_words]
            )
            matchers = [
                SequenceMatcher(
                    None, doc_words, split_words(items[int(item_id)][1]), autojunk=False
                )
                for item_id in row.item_ids
            ]
            assert match.n_words == max(
                matcher.find_longest_match().size for matcher in matchers
            )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rows = [*edge_case_rows(), (1, "again " * 30_000)]
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "two, words"),
        (4, "語言模型"),
        (None, "X"),
        (10, "again " * 40),
    ]
    items += [
        (9, random_text(1, 30)),
        (9, random_text(1, 30)),
        (11, random_text(1, 20).upper()),
        (12, random_text(1100, 400)),
    ]
    result_df = compute_contamination(documents(spark, rows), benchmark(spark, items))
    assert summary(result_df) == reference_contamination(rows, items)


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    words = random_text(0, 14).split()
    split_rows = [(1, " ".join(words[:7])), (2, " ".join(words[7:]))]
    full_rows = [(1, " ".join(words))]
    docs = local_table(spark, split_rows, "doc_id int, text string").coalesce(1)
    assert collect_sorted(
        compute_contamination(docs, benchmark(spark, full_rows)), "n_hit"
    ) == [(0,), (0,)]
    assert collect_sorted(
        compute_contamination(
            documents(spark, full_rows), benchmark(spark, split_rows)
        ),
        "longest.n_words",
    ) == [(7,)]


def test_drops_documents_with_at_least_five_percent_overlap(spark, as_if_large):
    passage = random_text(0, 13)
    rows = [
        (1, f"{passage} {random_text(1, 247)}"),
        (2, f"{passage} {random_text(1, 248)}"),
        (3, None),
        (3, None),
    ]
    docs = documents(spark, [*rows, (None, passage), (None, "clean"), (1, "clean")])
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, passage)]))
    assert clean_df.columns == docs.columns
    assert collect_sorted(clean_df, "doc_id") == [(1,), (2,), (3,), (3,), (None,)]


def test_handles_empty_tables(spark):
    assert (
        compute_contamination(
            documents(spark, []), benchmark(spark, [(1, "x")])
        ).count()
        == 0
    )
    assert summary(
        compute_contamination(
            documents(spark, [(1, "x"), (2, "")]), benchmark(spark, [])
        )
    ) == [
        (1, 1, 0, [], False),
        (2, 0, 0, [], False),
    ]
