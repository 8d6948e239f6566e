"""Substring deduplication: remove long spans seen earlier in the corpus, found as unitigs of its De Bruijn graph."""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.llm.arrays import (
    CASE_SENSITIVE_TABLE,
    Words,
    split_batches,
    range_coverage_mask,
    list_array,
    sums,
)
from riskgrove.llm.corpus import doc_id, configure_arrow_batch_size, sanitize_text
from riskgrove.llm.de_bruijn import (
    BLOCK_BYTES,
    find_repeated_walks,
    find_unitig_occurrences,
    unitigs,
)
from riskgrove.llm.parcels import ShuffleRouter
from riskgrove.operators.joins import lookup_join
from riskgrove.workspace import materialize, eager_shuffle_cleanup

_DOCUMENT_KEY_COLUMNS = ["doc", "variant"]
_TEXT_BYTES = 1 << 19
_DIGEST_BYTES = 16
_CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, stop: long>>, text string"


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the id, or the maximum long if null) and ``variant`` (a text hash for duplicate ids, otherwise 0)."""
    texts = docs.select(doc_id(), sanitize_text()).withColumn(
        "doc", F.coalesce("doc_id", F.lit(2**63 - 1))
    )
    duplicate_ids = materialize(
        texts.groupBy("doc").count().filter("count > 1"), "repeated-ids"
    )
    texts = lookup_join(texts, duplicate_ids, ["doc"], spread_by="text", how="left")
    return texts.selectExpr(
        "doc_id", "text", "doc", "IF(count IS NULL, 0L, xxhash64(text)) AS variant"
    )


def _with_spans(texts: DataFrame, occurrences: DataFrame, how: str) -> DataFrame:
    """Add each text's occurrences as a ``spans`` array. Spans share no edges, so a text has fewer spans than words."""
    spans = occurrences.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "n_edges")).alias("spans")
    )
    return lookup_join(
        texts,
        materialize(spans, "spans"),
        _DOCUMENT_KEY_COLUMNS,
        spread_by="doc",
        how=how,
    )


def _word_ranges(
    block: pa.RecordBatch, words: Words, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and its start and stop word offsets within the block."""
    spans = block["spans"].flatten()
    rows = np.repeat(
        np.arange(len(block)), block["spans"].value_lengths().fill_null(0).to_numpy()
    )
    starts = words.bounds[rows] + spans.field("start").to_numpy()
    return rows, starts, starts + spans.field("n_edges").to_numpy() + k - 1


def _with_span_digests(texts: DataFrame, occurrences: DataFrame, k: int) -> DataFrame:
    """Add a ``digest`` of the actual words at each occurrence's position."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, _TEXT_BYTES):
            words = Words.of(block["text"], CASE_SENSITIVE_TABLE)
            rows, starts, stops = _word_ranges(block, words, k)
            byte_ranges = zip(
                words.starts[starts].tolist(), words.starts[stops].tolist(), strict=True
            )
            digests = pa.array(
                [
                    sha256(words.data[start:stop]).digest()[:_DIGEST_BYTES]
                    for start, stop in byte_ranges
                ]
            )
            columns = [
                *block.select(_DOCUMENT_KEY_COLUMNS).take(rows).columns,
                *block["spans"].flatten().flatten(),
                digests,
            ]
            yield pa.record_batch(
                columns, [*_DOCUMENT_KEY_COLUMNS, "start", "n_edges", "digest"]
            )

    schema = "doc long, variant long, start long, n_edges long, digest binary"
    return _with_spans(texts.drop("doc_id"), occurrences, "inner").mapInArrow(
        hash_spans, schema
    )


def _verify_repeats(hashed_spans: DataFrame) -> DataFrame:
    """Return the occurrences whose digest also appears at an earlier position in the corpus."""
    position = "struct(doc, variant, start)"
    earliest = materialize(
        hashed_spans.groupBy("digest").agg(F.expr(f"min({position}) AS earliest")),
        "earliest",
    )
    return lookup_join(hashed_spans, earliest, ["digest"], spread_by=position).filter(
        f"{position} > earliest"
    )


def _remove_spans(block: pa.RecordBatch, k: int) -> pa.RecordBatch:
    words = Words.of(block["text"], CASE_SENSITIVE_TABLE)
    is_removed = range_coverage_mask(*_word_ranges(block, words, k)[1:], len(words))
    # Insert a False sentinel after each text so that ranges in adjacent texts don't merge.
    padded_mask = np.insert(is_removed, words.bounds[1:], False)
    offsets = words.bounds + np.arange(len(block) + 1)
    starts, stops = (
        np.flatnonzero(padded_mask != np.roll(padded_mask, 1)).reshape(-1, 2).T
    )
    text_starts = offsets[np.searchsorted(offsets, starts, side="right") - 1]
    removed = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": sums(is_removed, words.bounds, np.int64),
            "removed": list_array(removed, np.searchsorted(starts, offsets)),
            "text": words.joined(~is_removed),
        }
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, router: ShuffleRouter | None = None
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared case-sensitively. Earlier means in a document with a smaller
    id, or at a smaller offset in the same document. All sequences are matched against the original input.

    Each input row produces one output row. Rows with the same id and text count as one document and get the same
    result. Null ids sort last, and different texts with the same id are ordered by hash. A null or empty text has
    no words, and empty input returns no rows.

    Args:
        router: How edges are partitioned; does not affect the result. Defaults to one bucket per 4 MB of text.

    Returns:
        ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges, and ``text``, the remaining
        words joined by single spaces.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = _with_document_key(docs)
    if router is None:
        router = ShuffleRouter(
            1
            + docs.agg(F.expr("nvl(sum(octet_length(text)), 0)")).first()[0]
            // BLOCK_BYTES
        )
    with eager_shuffle_cleanup(docs.sparkSession):
        walks = materialize(
            find_repeated_walks(texts, window, router).distinct(), "walks"
        )
        occurrences = find_unitig_occurrences(
            walks, materialize(unitigs(walks), "unitigs")
        )
        hashed_spans = materialize(
            _with_span_digests(texts, occurrences, window), "spelled"
        )
        annotated = _with_spans(texts, _verify_repeats(hashed_spans), "left")
    return annotated.mapInArrow(
        lambda batches: (
            _remove_spans(block, window)
            for block in split_batches(batches, _TEXT_BYTES)
        ),
        _CLEANED_SCHEMA,
    )
