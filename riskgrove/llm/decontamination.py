"""Detect benchmark contamination in training documents using suffix arrays of the training text.

Each task splits its documents into shards, builds a word-level suffix array per shard and binary-searches
it for every benchmark suffix. The training text is never shuffled. The benchmark is broadcast in blocks
of bounded size, with one pass over the documents per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrove.llm.arrays import (
    STRIP_PUNCTUATION_TABLE,
    Words,
    split_batches,
    changes,
    range_coverage_mask,
    list_array,
    offsets_to_parent_indices,
    concat_ranges,
)
from riskgrove.llm.corpus import row_key, unique_column_name, sanitize_text
from riskgrove.llm.suffix_array import Matches, SuffixArray
from riskgrove.operators.joins import lookup_join
from riskgrove.operators.ordering import with_running_totals
from riskgrove.workspace import materialize

_SHARD_BYTES = 2 << 20
_MATCHES_SCHEMA = """
    key struct<doc_id: long, text_hash: long>, n_words long, hits array<struct<start: long, stop: long>>,
    item_ids array<string>, longest struct<n_words: long, item_id: string, item_start: long, doc_start: long>
"""
# Count the words covered by possibly overlapping ranges. The ranges must be sorted by start.
_MATCHED_WORD_COUNT_SQL = """
    aggregate(hits, named_struct('n', 0L, 'reach', 0L), (so_far, hit) -> named_struct(
        'n', so_far.n + greatest(hit.stop - greatest(hit.start, so_far.reach), 0),
        'reach', greatest(so_far.reach, hit.stop)
    )).n
"""


class _BenchmarkBlock:
    """A tokenized block of benchmark items. Positions count words plus one separator after each item."""

    def __init__(self, items: pa.Table, window: int):
        self.ids = items["item_id"].combine_chunks()
        self._words = Words.of(items["text"].combine_chunks(), STRIP_PUNCTUATION_TABLE)
        self._distinct, self._numbers = self._words.numbered()
        self.bounds = self._words.bounds + np.arange(len(items) + 1)
        self.item_at = offsets_to_parent_indices(self.bounds)
        widths = np.minimum(self._words.counts, window)
        n_windows = np.where(widths > 0, self._words.counts - widths + 1, 0)
        self.window_starts = concat_ranges(self.bounds[:-1], n_windows)
        self.window_widths = np.repeat(widths, n_windows)

    def pattern(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode the items with a shard's word ids, using -1 for separators and out-of-vocabulary words."""
        shard_word_ids = (
            pc.index_in(self._distinct, vocabulary).fill_null(-1).to_numpy()
        )
        return np.insert(shard_word_ids[self._numbers], self._words.bounds[1:], -1)


class _DocumentShard:
    """A shard of documents and its suffix array. A unique sentinel ends each document, so no match spans two."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts, STRIP_PUNCTUATION_TABLE)
        self.n_words = words.counts
        self.vocabulary, word_ids = words.numbered()
        self.index = SuffixArray(
            np.insert(
                word_ids, words.bounds[1:], len(self.vocabulary) + np.arange(len(texts))
            )
        )
        self._bounds = words.bounds + np.arange(len(texts) + 1)
        self._doc_at = offsets_to_parent_indices(self._bounds)

    def _by_document(self, doc_idx: np.ndarray, values: pa.Array) -> pa.Array:
        return list_array(
            values, np.searchsorted(doc_idx, np.arange(len(self._bounds)))
        )

    def hits_and_items(
        self, windows: Matches, items: _BenchmarkBlock
    ) -> tuple[pa.Array, pa.Array]:
        """Return each document's matched word ranges and the ids of the matching benchmark items."""
        # Identical n-grams share a suffix array range, so deduplicate them to expand each range only once.
        (low, high, width), window_ngrams = np.unique(
            np.stack([windows.low, windows.high, windows.length]),
            axis=1,
            return_inverse=True,
        )
        hit_ngrams = np.repeat(np.arange(len(low)), high - low)
        positions = self.index.order[concat_ranges(low, high - low)]
        is_hit = range_coverage_mask(
            positions, positions + width[hit_ngrams], len(self._doc_at)
        )
        starts, stops = np.flatnonzero(is_hit != np.roll(is_hit, 1)).reshape(-1, 2).T
        docs = self._doc_at[starts]
        hits = pa.StructArray.from_arrays(
            [starts - self._bounds[docs], stops - self._bounds[docs]], ["start", "stop"]
        )

        doc_ngrams, doc_idx = np.unique(
            np.stack([hit_ngrams, self._doc_at[positions]]), axis=1
        )
        item_ngrams, item_idx = np.unique(
            np.stack([window_ngrams.ravel(), items.item_at[windows.start]]), axis=1
        )
        start, end = np.searchsorted(item_ngrams, [doc_ngrams, doc_ngrams + 1])
        pairs = np.unique(
            np.repeat(doc_idx, end - start) * len(items.ids)
            + item_idx[concat_ranges(start, end - start)]
        )
        doc_idx, item_idx = np.divmod(pairs, len(items.ids))
        return self._by_document(docs, hits), self._by_document(
            doc_idx, items.ids.take(item_idx)
        )

    def longest(self, matches: Matches, items: _BenchmarkBlock) -> pa.Array:
        """Return each document's longest match, breaking ties by earliest start in the document."""
        match_by_suffix = np.full(len(self._doc_at), -1)
        for i in np.lexsort([-matches.start, matches.length]).tolist():
            match_by_suffix[matches.low[i] : matches.high[i]] = i
        positions = self.index.order[match_by_suffix >= 0]
        match_idx = match_by_suffix[match_by_suffix >= 0]
        order = np.lexsort(
            [positions, -matches.length[match_idx], self._doc_at[positions]]
        )
        best_idx = order[changes(self._doc_at[positions[order]])]
        positions = positions[best_idx]
        match_idx = match_idx[best_idx]

        doc_idx = self._doc_at[positions]
        item_idx = items.item_at[matches.start[match_idx]]
        fields = {
            "n_words": matches.length[match_idx],
            "item_id": items.ids.take(item_idx),
            "item_start": matches.start[match_idx] - items.bounds[item_idx],
            "doc_start": positions - self._bounds[doc_idx],
        }
        row_idx = pc.index_in(np.arange(len(self.n_words)), pa.array(doc_idx))
        return pa.record_batch(fields).to_struct_array().take(row_idx)


def _find_benchmark_matches(
    texts: DataFrame, block: Broadcast, window: int
) -> DataFrame:
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _BenchmarkBlock(block.value, window)
        for rows in split_batches(batches, _SHARD_BYTES):
            shard = _DocumentShard(rows["text"])
            pattern = items.pattern(shard.vocabulary)
            windows, matches = shard.index.search(
                pattern, items.window_starts, items.window_widths
            )
            columns = [
                rows["key"],
                shard.n_words,
                *shard.hits_and_items(windows, items),
                shard.longest(matches, items),
            ]
            yield pa.record_batch(
                columns, ["key", "n_words", "hits", "item_ids", "longest"]
            )

    return texts.mapInArrow(search_shards, _MATCHES_SCHEMA)


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Yield one or more broadcast blocks of distinct items. A block exceeds ``block_bytes`` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text()
    ).distinct()
    size_sql = "octet_length(text) + nvl(octet_length(item_id), 0) + 8"
    n_bytes = items.agg(F.expr(f"nvl(sum({size_sql}), 0)")).first()[0]
    chunks = [items]
    if n_bytes > block_bytes:
        totals = with_running_totals(items, items.columns, {"reach": size_sql})
        chunks = [
            totals.filter(F.col("reach").between(i + 1, i + block_bytes))
            for i in range(0, n_bytes, block_bytes)
        ]
    for chunk in chunks:
        block = (
            chunk.select(*items.columns)
            .toArrow()
            .sort_by([(name, "ascending") for name in items.columns])
        )
        yield benchmark.sparkSession.sparkContext.broadcast(block)


def _merge_matches(matches: DataFrame, new_matches: DataFrame) -> DataFrame:
    """Merge the matches from another benchmark block into the accumulated matches."""
    new_matches = (
        new_matches.filter("size(hits) > 0")
        .dropDuplicates(["key"])
        .select("key", F.struct("*").alias("more"))
    )
    return lookup_join(
        matches, materialize(new_matches, "hits"), ["key"], spread_by="key", how="left"
    ).selectExpr(
        "key",
        "n_words",
        "nvl(array_union(hits, more.hits), hits) AS hits",
        "nvl(concat(item_ids, more.item_ids), item_ids) AS item_ids",
        """IF(longest IS NULL OR array(more.longest.n_words, -more.longest.doc_start)
                               > array(longest.n_words, -longest.doc_start), more.longest, longest) AS longest""",
    )


def compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Measure each full document's verbatim overlap with a ``benchmark`` of ``item_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of an item, or the entire item if it is shorter. A document word counts as a hit
    if it falls within an occurrence of a window.

    Produces one row per input row, even with null or duplicate ids. Null or empty text in either table
    has no words, and an empty benchmark matches nothing. Items that share an id are listed once; items
    with a null id contribute hits but aren't listed.

    Returns:
        ``key``, ``doc_id``, ``n_words``, ``n_hit``; the ``hits`` as word ranges; the sorted ``item_ids`` as
        strings; the ``longest`` verbatim match with its item and document offsets, or null if there are no hits;
        and ``contaminated``, which is true if at least one word in ``words_per_hit`` is a hit.
    """
    texts = docs.select(row_key(), sanitize_text())
    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    matches = _find_benchmark_matches(texts, next(blocks), window)
    for block in blocks:
        matches = _merge_matches(
            materialize(matches, "findings"),
            _find_benchmark_matches(texts, block, window),
        )
        block.destroy()
    return (
        matches.withColumns(
            {"hits": F.sort_array("hits"), "doc_id": F.col("key.doc_id")}
        )
        .withColumn(
            "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
        )
        .withColumn("n_hit", F.expr(_MATCHED_WORD_COUNT_SQL))
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND {words_per_hit:d} * n_hit >= n_words"),
        )
        .select(
            "key",
            "doc_id",
            "n_words",
            "n_hit",
            "hits",
            "item_ids",
            "longest",
            "contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """Drop the rows that ``compute_contamination`` flags as contaminated, preserving all columns."""
    key = unique_column_name(docs, "key")
    contaminated = compute_contamination(docs, benchmark, window, words_per_hit).filter(
        "contaminated"
    )
    contaminated = materialize(
        contaminated.select(F.col("key").alias(key)).distinct(), "contaminated"
    )
    return lookup_join(
        docs.withColumn(key, row_key()),
        contaminated,
        [key],
        spread_by=key,
        how="left_anti",
    ).drop(key)
