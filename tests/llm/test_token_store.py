"""Tests that token ids round-trip through the token store and its Elias-Fano index is near-minimal in size."""

import io
import math
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskgrove.llm.corpus import resolve_tokenizer_path
from riskgrove.llm.elias_fano import EliasFano
from riskgrove.llm.queries import WORD_VOCABULARY, stored_token_ids
from riskgrove.llm.token_store import TokenShard, read_token_store, write_token_store
from tests.llm.corpora import edge_case_rows, documents, sort_rows, random_text


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, end_id: int = 2
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), max_size=700).map(sorted)
)
def test_elias_fano_round_trip(values):
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2500, 50_000))
    encoded = EliasFano.encode(values)
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < math.log2(values[-1] / len(values)) + 2.2
    )
    assert (encoded.select(np.arange(len(values))) == values).all()


def test_elias_fano_rejects_unsorted_input_and_out_of_range_indices():
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).select([2])


@pytest.mark.parametrize(
    "vocabulary, end_id", [(WORD_VOCABULARY, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_cases_round_trip_in_doc_id_order(
    spark, as_if_large, tmp_path, vocabulary, end_id
):
    rows = edge_case_rows()
    store_dir = str(tmp_path / "a store")
    write_token_store(
        documents(spark, rows), store_dir, resolve_tokenizer_path(vocabulary), end_id
    )
    stored = read_token_store(spark, store_dir).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(vocabulary)))
    expected = [
        (doc_id, reference_token_ids(tokenizer, text, end_id)) for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, row.token_ids) for row in stored) == sort_rows(
        expected
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.token_ids) for row in stored),
    ][:-1]


def test_full_shards_roll_over_and_are_readable_without_spark(
    spark, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    docs = documents(spark, [(doc_id, random_text(doc_id, 50)) for doc_id in range(20)])
    write_token_store(
        docs, str(tmp_path), resolve_tokenizer_path(WORD_VOCABULARY), 2, shard_tokens=1
    )
    (tmp_path / "shard-0000000-00000-lost.ids").write_bytes(b"left by a lost executor")

    manifest = pq.read_table(tmp_path / "manifest").sort_by("start").to_pylist()
    assert [entry["n_documents"] for entry in manifest] == [4] * 5
    shard = TokenShard(str(tmp_path / manifest[2]["shard"]))
    assert shard.doc_ids(1, 2).to_pylist() == [9]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_VOCABULARY)))
    assert shard.tokens(1, 2).tolist() == reference_token_ids(
        tokenizer, random_text(9, 50)
    )
    assert read_token_store(spark, str(tmp_path)).count() == 20
    with pytest.raises(FileExistsError):
        write_token_store(
            docs, str(tmp_path), resolve_tokenizer_path(WORD_VOCABULARY), 2
        )


def test_empty_table_writes_empty_store(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_VOCABULARY), 2
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_VOCABULARY)))
    expected = []
    offset = 0
    for doc in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = reference_token_ids(tokenizer, doc["text"])
        expected.append(
            (
                doc["doc_id"],
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        offset += len(ids)
    assert sorted(map(tuple, stored_token_ids(spark, small_dir).collect())) == expected
