"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from riskgrove.errors import ConfigError
from riskgrove.llm.covering import find_near_duplicate_edges, covering_masks
from riskgrove.llm.queries import simhash_groups
from riskgrove.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from riskgrove.workspace import local_table
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    sort_rows,
    random_text,
    collect_sorted,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(hashes, radius: int = 3) -> dict[int, frozenset]:
    return connected_groups(
        hashes,
        (
            (a, b)
            for a, b in combinations(set(hashes), 2)
            if (a ^ b).bit_count() <= radius
        ),
    )


def reference_components(rows: list[tuple]) -> list[tuple]:
    doc_hashes = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = reference_groups([simhash for _, simhash in doc_hashes])
    return sort_rows(
        (
            doc_id,
            simhash,
            min(
                (
                    other_id
                    for other_id, other_hash in doc_hashes
                    if other_hash in groups[simhash] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, simhash in doc_hashes
    )


def near_duplicate_rows() -> list[tuple]:
    base_text = random_text(0, 300)
    return [
        (doc_id, f"{base_text} {random_text(doc_id, doc_id % 7)}")
        for doc_id in range(60)
    ] + [(60, base_text.upper())]


def test_masks_cover_all_three_bit_differences():
    masks = covering_masks(3)
    for fixed_bits, mask_family in [
        (0, masks),
        *((mask, covering_masks(3, mask)) for mask in masks),
    ]:
        triples = map(
            sum,
            combinations(
                [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], 3
            ),
        )
        assert all(
            any(mask & triple == 0 for mask in mask_family) for triple in triples
        )
        assert min(mask.bit_count() for mask in mask_family) >= (
            49 if fixed_bits else 33
        )


@pytest.mark.parametrize(
    "radius, bucket_size", [(3, 1024), (3, 4), (1, 2), (0, 2), (5, 30)]
)
def test_edges_preserve_connected_components(spark, radius, bucket_size):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(6)]
    hashes = {
        c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7)))
        for c in centres
        for _ in range(80)
    }
    fingerprints_df = local_table(
        spark,
        [(simhash - (simhash >> 63 << 64),) for simhash in hashes],
        "fingerprint long",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(fingerprints_df, radius, bucket_size)
        .distinct()
        .collect()
    ]
    assert connected_groups(hashes, edges) == reference_groups(hashes, radius)


def test_rejects_out_of_range_radius(spark):
    with pytest.raises(ConfigError):
        find_near_duplicate_edges(local_table(spark, [], "fingerprint long"), 9)


def test_edge_cases_and_near_duplicates_match_reference(spark, as_if_large):
    rows = edge_case_rows() + near_duplicate_rows()
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert sort_rows(
        (doc_id, simhash % 2**64, component_id)
        for doc_id, simhash, component_id in actual
    ) == reference_components(rows)


def test_dedup_keeps_one_row_per_group(spark):
    rows = [*edge_case_rows(), *near_duplicate_rows(), (None, random_text(0, 300))]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    groups = reference_groups([reference_simhash(text) for _, text in rows])
    representatives = {
        groups[simhash]: (component_id, "other", "other")
        for _, simhash, component_id in reference_components(rows)
    }
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "key", "copy") == sort_rows(
        representatives.values()
    )


def test_dedup_shuffles_texts_once(spark, as_if_large, recorded, tmp_path):
    texts = [random.Random(seed).randbytes(10_000).hex() for seed in range(100)]
    documents(spark, list(enumerate(texts))).write.parquet(str(tmp_path / "docs"))
    deduplicated_df = drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    with recorded() as metrics:
        assert len(deduplicated_df.collect()) == len(texts)
    assert metrics.bytes_shuffled < 1.2 * sum(map(len, texts))


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_pairwise_reference(spark, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    expected = reference_components(
        list(zip(docs["doc_id"], docs["text"], strict=True))
    )
    actual = collect_sorted(
        simhash_groups(spark, medium_dir), "doc_id", "fingerprint", "component_id"
    )
    assert actual == sort_rows(
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, simhash, component_id in expected
    )
