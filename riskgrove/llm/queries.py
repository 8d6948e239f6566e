"""Queries that run the corpus operators on a data directory, with results compact enough to compare between runs."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrove.llm.corpus import (
    in_fold,
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from riskgrove.llm.decontamination import compute_contamination
from riskgrove.llm.language_id import predict_language, train_language_classifier
from riskgrove.llm.lm_scoring import score_texts
from riskgrove.llm.secret_scan import EXAMPLE, SECRET_PATTERNS, LIVE, find_secrets
from riskgrove.llm.segmentation import sample_segmentations
from riskgrove.llm.simhash import find_near_duplicate_groups
from riskgrove.llm.substring_dedup import remove_repeated_spans
from riskgrove.llm.token_store import read_token_store, write_token_store
from riskgrove.llm.toxicity import train_toxicity_classifier, predict_toxicity
from riskgrove.workspace import scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
REPEATED_SPAN_REMOVAL_SQL = (
    resources.files(__package__) / "repeated_span_removal.sql"
).read_text(encoding="utf-8")


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store and read back each one's offset, token count and CRC-32."""
    store_dir = output_dir or scratch_path(spark, "tokens")
    write_token_store(
        read_documents(spark, data_dir),
        store_dir,
        resolve_tokenizer_path(WORD_VOCABULARY),
        END_OF_DOCUMENT,
    )
    stored = read_token_store(spark, store_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    language = predict_language(
        spark, train_language_classifier(docs.filter(~held_out))
    )
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count, matched items and longest match."""
    contamination = compute_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "nvl(longest.n_words, 0) AS longest_match",
        "longest.item_id AS longest_item_id",
        "longest.item_start AS longest_item_start",
        "longest.doc_start AS longest_doc_start",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        predict_toxicity(spark, model).alias("score"),
    )
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 20 or more words and return word counts and a digest of each remaining text."""
    cleaned = remove_repeated_spans(read_documents(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts by kind and by verdict."""
    base_kinds = [rule.name for rule in SECRET_PATTERNS if rule.always_reported]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
            ),
            ",",
        )

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            F.size(filter_secrets("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ),
        format_spans(filter_secrets("verdict", LIVE)).alias("live_spans"),
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the context-tree and unigram models, both trained on six of seven folds."""
    return score_texts(read_documents(spark, data_dir), held_out=in_fold(7, 2))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings of each document and verify each by decoding it."""
    return sample_segmentations(
        read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_VOCABULARY)
    )
