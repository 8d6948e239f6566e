"""Tests that unitig-based deduplication removes the same words as a reference that tracks every sliding window."""

import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis.extra import numpy as arrays

from riskgrove.llm import de_bruijn
from riskgrove.llm.hashing import window_hashes
from riskgrove.llm.parcels import ShuffleRouter, pack, unpack
from riskgrove.llm.queries import REPEATED_SPAN_REMOVAL_SQL, repeated_span_removal
from riskgrove.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    sort_rows,
    random_text,
    collect_sorted,
)


def reference_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")), set()
        for pos in range(len(words) - window_size + 1):
            if words[pos : pos + window_size] in seen:
                removed.update(range(pos, pos + window_size))
            seen.add(words[pos : pos + window_size])
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed),
            sorted(removed),
            deduplicated_text,
        )
    return sort_rows(results[row] for row in rows)


def run_substring_dedup(
    spark, rows: list[tuple], window_size: int, routing: ShuffleRouter | None = None
) -> list[tuple]:
    results = remove_repeated_spans(
        documents(spark, rows), window_size, routing
    ).collect()
    return sort_rows(
        (*row[:3], [pos for span in row.removed for pos in range(*span)], row.text)
        for row in results
    )


@settings(deadline=None)
@given(arrays.arrays(np.int64, arrays.array_shapes(min_dims=2, max_dims=2)))
def test_pack_unpack_round_trip(records):
    assert (unpack(pack(records)) == records).all()


@pytest.mark.parametrize("routing", [None, ShuffleRouter(n_buckets=7, fan_out=3)])
def test_overlapping_short_repeats_match_reference(spark, routing):
    rows = [(i * 7 % 61 - 30, random_text(i, i, vocabulary=3)) for i in range(61)]
    assert run_substring_dedup(spark, rows, 6, routing) == reference_substring_dedup(
        rows, 6
    )


def test_edge_cases_and_window_size_boundary(spark):
    rows = [
        *edge_case_rows(),
        (2000, random_text(1100, 70_000)),
        (2001, "again " * 3000),
        (2002, "to and fro\n" * 500),
    ]
    rows += [
        (2003, random_text(1, 19)),
        (2004, random_text(1, 20).replace(" ", "\t \n")),
        (2005, random_text(1, 30).upper()),
    ]
    rows += [(None, random_text(2, 25)), *[(2006, random_text(3, 30))] * 4]
    assert run_substring_dedup(spark, rows, 20) == reference_substring_dedup(rows, 20)


def test_unitigs_split_at_walk_boundaries(spark):
    words = random_text(0, 40, vocabulary=10**9).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:25])),
        (3, " ".join(words[10:])),
        (4, " ".join(words[10:])),
    ]
    texts_df = documents(spark, rows).selectExpr(
        "doc_id AS doc", "0L AS variant", "text"
    )
    unitigs_df = de_bruijn.unitigs(
        de_bruijn.find_repeated_walks(texts_df, 5, ShuffleRouter(2))
    )
    assert collect_sorted(unitigs_df, "source_doc", "first", "stop", "n_repeats") == [
        (1, 0, 10, 1),
        (1, 10, 21, 3),
        (1, 21, 36, 2),
    ]


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    monkeypatch.setattr(
        de_bruijn, "window_hashes", lambda words, k: window_hashes(words, k) % 256
    )
    rows = [(doc_id, random_text(doc_id, 40)) for doc_id in range(20)]
    assert run_substring_dedup(spark, rows, 5) == reference_substring_dedup(rows, 5)


def test_empty_table(spark):
    assert run_substring_dedup(spark, [], 20) == []


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = conn.sql(REPEATED_SPAN_REMOVAL_SQL).fetchall()
    assert collect_sorted(repeated_span_removal(spark, small_dir), "*") == sort_rows(
        expected
    )
