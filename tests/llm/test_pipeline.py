"""Tests that every pipeline stage is applied and clean documents are preserved. The test credential is fake."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from riskgrove.llm.corpus import resolve_tokenizer_path
from riskgrove.llm.queries import PIECE_VOCABULARY
from riskgrove.llm.segmentation import decode_pieces
from riskgrove.workspace import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    random_text,
    collect_sorted,
)

PASSAGE = random_text(900, 30)


def write_benchmark(data_dir) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [PASSAGE]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = [(doc_id, random_text(doc_id, 60)) for doc_id in range(20)]
    clean += [
        (20, random_text(20, 50_000)),
        (None, random_text(21, 60)),
        (1, random_text(22, 60)),
    ]
    unidentified = [(30, None), (31, ""), (32, "12 34"), (33, "Это другой язык")]
    duplicates = [
        clean[2],
        (40, clean[3][1].upper()),
        (41, f"{clean[20][1]} w1"),
        (None, clean[4][1]),
    ]
    contaminated = [
        (50, f"{random_text(50, 100)} {PASSAGE}"),
        (60, f"{random_text(60, 60)} token=q7Rt2Lk9Zx4Vb8"),
    ]
    rows = [
        dict.fromkeys(CONFLICTING_COLUMNS, 0)
        | {"doc_id": doc_id, "text": text, "source": "site" if doc_id else None}
        for doc_id, text in clean + unidentified + duplicates + contaminated
    ]
    table = pa.Table.from_pylist(rows).append_column(
        "lang", pa.array(["ww"] * 20 + [None] * (len(rows) - 20))
    )
    pq.write_table(table, tmp_path / "documents.parquet")

    encoded_df = corpus_pipeline.run(spark, write_benchmark(tmp_path))
    decoded_df = encoded_df.withColumn(
        "text",
        decode_pieces(spark, "piece_ids", resolve_tokenizer_path(PIECE_VOCABULARY)),
    )
    assert collect_sorted(decoded_df, "doc_id", "text") == sort_rows(
        [*clean, (60, f"{random_text(60, 60)} token=<SECRET>")] * 2
    )


def test_empty_table_preserves_schema_until_last_stage(spark, tmp_path):
    docs = documents(spark, [], "lang string, source string, n_chars long")
    data_dir = write_benchmark(tmp_path)
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
    assert docs.count() == 0
