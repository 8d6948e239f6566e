"""Score documents with a context-tree language model trained on the corpus and with a unigram baseline."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrove.errors import ConfigError
from riskgrove.llm.arrays import LOWERCASE_TABLE, Words
from riskgrove.llm.context_tree import (
    MAX_DEPTH,
    extract_byte_ngrams,
    compute_ngram_probabilities,
)
from riskgrove.llm.corpus import doc_id, configure_arrow_batch_size, sanitize_text
from riskgrove.llm.unit_tables import UnitTable, count_units, sum_unit_values
from riskgrove.session import run_concurrently
from riskgrove.workspace import materialize, eager_shuffle_cleanup


def _words(texts: pa.Array) -> tuple:
    words = Words.of(texts, LOWERCASE_TABLE)
    distinct_words, word_ids = words.numbered()
    return distinct_words.cast(pa.string()), word_ids, words.bounds


def _count_words(texts: DataFrame) -> DataFrame:
    return materialize(count_units(texts, _words, "string"), "words")


def _build_word_table(counts: DataFrame) -> UnitTable:
    value_exprs = [
        "1D AS n_words",
        "double(n_train > 0) AS n_known_words",
        "log10(n_train + 1) AS log_counts",
    ]
    return UnitTable(_words, counts.selectExpr("unit", "n_all", *value_exprs))


def _build_ngram_table(texts: DataFrame, depth: int) -> UnitTable:
    def extract_ngrams(batch: pa.Array) -> tuple:
        return extract_byte_ngrams(batch, depth)

    counts = materialize(count_units(texts, extract_ngrams, "long"), "grams")
    return UnitTable(
        extract_ngrams,
        materialize(compute_ngram_probabilities(counts, depth), "probabilities"),
    )


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 4, broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Train on all rows that aren't ``held_out`` and score every text in full, without pruning or sampling.

    Each input row produces one output row, and rows with null or duplicate ids still count in training. A null
    ``held_out`` is treated as true. Null texts are treated as empty, and empty texts are still scored on their
    end-of-text marker. With no training rows, every bit has probability 0.5. Empty input returns no rows.

    Args:
        depth: The maximum context length in bytes.
        broadcast_bytes: The maximum number of bytes to broadcast from each count table. Does not affect results.

    Returns:
        ``doc_id``, ``held_out`` and the scores of both models. The baseline's tokens are ASCII-lowercased words
        plus an end-of-text marker. Its columns are ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens`` (total training tokens) and ``base_score`` (log10 probability with add-one smoothing).
        The context-tree columns are ``score`` (log10 probability of the text's bytes and end-of-text marker)
        and ``bits_per_byte`` (counting the marker as one byte).
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ConfigError(f"The depth must lie between 0 and {MAX_DEPTH}, not {depth}.")
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    texts = docs.select(
        doc_id(), F.coalesce(held_out, F.lit(True)).alias("held_out"), sanitize_text()
    )
    with eager_shuffle_cleanup(spark):
        words, ngrams = run_concurrently(
            spark,
            [lambda: _count_words(texts), lambda: _build_ngram_table(texts, depth)],
        )
    n_end_tokens = texts.filter("NOT held_out").count()
    n_words, n_distinct = words.agg(
        F.expr("nvl(sum(n_train), 0)"), F.expr("count_if(n_train > 0)")
    ).first()
    denominator = (n_words + n_end_tokens) + (n_distinct + (n_end_tokens > 0)) + 1

    texts_with_size = texts.withColumn("n_bytes", F.octet_length("text"))
    return sum_unit_values(
        texts_with_size,
        {"words": _build_word_table(words), "grams": ngrams},
        broadcast_bytes,
    ).selectExpr(
        "doc_id",
        "held_out",
        "bigint(n_words) + 1 AS n_tokens",
        f"bigint(n_known_words) + {n_end_tokens > 0:d} AS n_known",
        f"{n_words + n_end_tokens}L AS train_tokens",
        f"log_counts + log10({n_end_tokens + 1}) - (n_words + 1) * log10({denominator}) AS base_score",
        "log_prob / ln(10) AS score",
        "-log_prob / ln(2) / (n_bytes + 1L) AS bits_per_byte",
    )
