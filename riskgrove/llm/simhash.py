"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts get fingerprints that differ in few bits.

Each text is read once and reduced to an eight-byte fingerprint. Fingerprints are deduplicated before
the search, so a text that makes up a third of the corpus costs no more to search than any other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.llm.arrays import LOWERCASE_TABLE, Words, split_batches, concat_ranges
from riskgrove.llm.corpus import row_key, unique_column_name, sanitize_text
from riskgrove.llm.covering import find_near_duplicate_edges
from riskgrove.llm.hashing import hash_phrases
from riskgrove.operators.components import connected_components
from riskgrove.operators.joins import lookup_join
from riskgrove.operators.ordering import top_per_group
from riskgrove.workspace import materialize

_BLOCK_BYTES = 1 << 18
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = Words.of(texts, LOWERCASE_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
    hashes = hash_phrases(
        words, shingle_starts, shingle_starts + np.repeat(widths, n_shingles)
    )

    # Counting byte values takes an eighth as many passes as counting individual bits.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
    ).view(np.int64)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, _BLOCK_BYTES):
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "fingerprint": compute_simhashes(block["text"], shingle_words),
                }
            )

    texts = docs.select(row_key(), sanitize_text())
    return texts.mapInArrow(
        fingerprint_partition, texts.selectExpr("key", "0L AS fingerprint").schema
    )


def _find_canonical_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to ``keeper``, the key of the first document in its connected component."""
    min_key = F.expr("min_by(key, struct(key.doc_id IS NULL, key)) AS key")
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(min_key), "distinct")
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "leader")
    canonical_keys = (
        components.join(distinct, "fingerprint")
        .groupBy("leader")
        .agg(min_key)
        .toDF("leader", "keeper")
    )
    mapping = lookup_join(
        components,
        materialize(canonical_keys, "keepers"),
        ["leader"],
        spread_by="fingerprint",
    )
    return distinct.join(mapping, "fingerprint", "left").selectExpr(
        "fingerprint", "key", "nvl(keeper, key) AS keeper"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    The full text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``shingle_words`` words
    is a single shingle. Two fingerprints are connected if their Hamming distance is at most ``max_distance``.

    A null or blank text has fingerprint zero and is matched like any other. Each input row produces one output row,
    even with duplicate ids. ``component_id`` is null only if all members' ids are null. Empty input returns no rows.
    """
    fingerprints = materialize(
        _compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    components = _find_canonical_keys(fingerprints, max_distance).selectExpr(
        "fingerprint", "keeper.doc_id AS component_id"
    )
    members = lookup_join(
        fingerprints,
        materialize(components, "components"),
        ["fingerprint"],
        spread_by="key",
    )
    return members.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the row.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "copy")
    canonical_keys = _find_canonical_keys(
        _compute_fingerprints(docs, shingle_words), max_distance
    ).filter("key = keeper")
    # A string key lets the join reuse the window's shuffle of the texts. Spark would cast a struct key and reshuffle.
    keyed = docs.withColumn(key_col, row_key().cast("string"))
    deduped = top_per_group(
        keyed, [key_col], [F.xxhash64(F.to_json(F.struct("*")))], 1, rank_col
    )
    return deduped.join(
        canonical_keys.select(F.col("key").cast("string").alias(key_col)), key_col
    ).drop(key_col, rank_col)
