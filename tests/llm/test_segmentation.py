"""Tests that segmentations are distinct, decode to the input, and are distributed as samples without replacement."""

import math
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from riskgrove.errors import ConfigError
from riskgrove.llm.corpus import resolve_tokenizer_path
from riskgrove.llm.lattice import load_piece_vocabulary
from riskgrove.llm.queries import PIECE_VOCABULARY
from riskgrove.llm.segmentation import decode_pieces, sample_segmentations
from riskgrove.workspace import local_table
from tests.llm.corpora import edge_case_rows, documents, random_text, collect_sorted


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


def all_segmentations(
    tokenizer, path, text: str, sharpness: float
) -> dict[tuple, float]:
    def segment(suffix: str) -> list[tuple]:
        heads = [
            ((tokenizer.piece_to_id(suffix[:size]),), size)
            for size in range(1, len(suffix) + 1)
        ]
        if suffix and heads[0][0] == (tokenizer.unk_id(),):
            heads[0] = (
                tuple(
                    tokenizer.piece_to_id(f"<0x{byte:02X}>")
                    for byte in suffix[0].encode()
                ),
                1,
            )
        valid_heads = [
            (head, size) for head, size in heads if head != (tokenizer.unk_id(),)
        ]
        return (
            [
                head + tail
                for head, size in valid_heads
                for tail in segment(suffix[size:])
            ]
            if suffix
            else [()]
        )

    log_weights = load_piece_vocabulary(path).log_weights
    weights = {
        ids: math.exp(sharpness * log_weights[list(ids)].sum())
        for ids in segment(tokenizer.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.mark.parametrize(
    "text, sharpness", [("then  on", 0.5), ("a①é\n語", 0.0), ("there", 2.0)]
)
def test_large_k_returns_all_segmentations(spark, library, path, text, sharpness):
    expected = all_segmentations(library, path, text, sharpness)
    rows = sample_segmentations(
        documents(spark, [(1, text)]), path, k=1000, sharpness=sharpness
    ).collect()
    assert [row.sample_no for row in rows] == list(range(1, len(expected) + 1))
    assert {
        tuple(row.piece_ids): math.exp(row.log_prob) for row in rows
    } == pytest.approx(expected)
    assert [row.perturbed_score for row in rows] == sorted(
        (row.perturbed_score for row in rows), reverse=True
    )
    assert {row.log_inclusion for row in rows} == {0}


def test_distribution_matches_sampling_without_replacement(spark, library, path):
    n_draws = 8000
    exact_probs = all_segmentations(library, path, "the in", 0.15)
    docs = documents(spark, [(doc_id, "the in") for doc_id in range(n_draws)])
    frequencies, weights = Counter(), Counter()
    for row in sample_segmentations(docs, path, k=3, sharpness=0.15).collect():
        frequencies[row.sample_no, tuple(row.piece_ids)] += 1 / n_draws
        weights[tuple(row.piece_ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / n_draws
        )

    for ids, p_first in exact_probs.items():
        p_second = sum(
            p_other * p_first / (1 - p_other)
            for other_ids, p_other in exact_probs.items()
            if other_ids != ids
        )
        for observed, expected in [
            (frequencies[1, ids], p_first),
            (frequencies[2, ids], p_second),
            (weights[ids], p_first),
        ]:
            assert observed == pytest.approx(
                expected, abs=4 * math.sqrt(expected / n_draws)
            )


def test_edge_cases_round_trip_in_spark_and_sentencepiece(spark, library, path):
    rows = edge_case_rows()
    samples_df = sample_segmentations(documents(spark, rows), path).withColumn(
        "text", decode_pieces(spark, "piece_ids", path)
    )
    samples_by_doc = defaultdict(list)
    for row in samples_df.collect():
        assert row.round_trip and library.decode(row.piece_ids) == row.text
        assert (
            row.n_pieces == len(row.piece_ids)
            and -math.inf < row.log_prob <= 0
            and row.log_inclusion <= 0
        )
        samples_by_doc[row.doc_id, row.text].append(tuple(row.piece_ids))
    for key, n_rows in Counter((doc_id, text or "") for doc_id, text in rows).items():
        assert list(Counter(samples_by_doc.pop(key)).values()) == [n_rows] * (
            2 if key[1] else 1
        )
    assert not samples_by_doc


def test_samples_depend_only_on_key_and_seed(spark, path):
    rows = [
        (
            doc_id,
            f"{random_text(doc_id % 5, 3)} spelled in countless different ways " * 40,
        )
        for doc_id in range(20)
    ]
    batch_samples = collect_sorted(
        sample_segmentations(documents(spark, rows), path).filter("doc_id = 7"), "*"
    )
    assert (
        collect_sorted(sample_segmentations(documents(spark, rows[7:8]), path), "*")
        == batch_samples
    )
    reseeded_samples = sample_segmentations(
        documents(spark, [rows[7], rows[12]]), path, seed=1
    ).collect()
    assert len({tuple(row[2]) for row in [*batch_samples, *reseeded_samples]}) == 6


def test_decoding_skips_nulls_and_control_symbols(spark, library, path):
    id_lists = [
        None,
        [],
        [1, *library.encode("Hello  wörld"), None, 2],
        [library.piece_to_id("<0xFF>")],
    ]
    ids_df = local_table(spark, [(ids,) for ids in id_lists], "ids array<int>")
    assert [
        row[0] for row in ids_df.select(decode_pieces(spark, "ids", path)).collect()
    ] == ["", "", "Hello  wörld", "�"]


def test_empty_table_and_invalid_k(spark, path):
    assert sample_segmentations(documents(spark, []), path).count() == 0
    with pytest.raises(ConfigError):
        sample_segmentations(documents(spark, []), path, k=0)
