"""Turn raw documents into training token ids: language ID, deduplication, decontamination, redaction, tokenization.

Each stage takes the Spark session, the full output of the previous stage, and the data directory. All stages
except the last preserve the input columns. Empty input passes through every stage and yields no rows.
"""

from pyspark.sql import DataFrame, SparkSession

from riskgrove.llm.corpus import (
    in_fold,
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from riskgrove.llm.decontamination import drop_contaminated
from riskgrove.llm.language_id import drop_unidentified, train_language_classifier
from riskgrove.llm.queries import PIECE_VOCABULARY
from riskgrove.llm.secret_scan import redact_secrets
from riskgrove.llm.segmentation import sample_segmentations
from riskgrove.llm.simhash import drop_near_duplicates
from riskgrove.workspace import materialize, eager_shuffle_cleanup


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as a corpus language, including null texts and those with no letters.

    ``lang`` is only a training label and may be null. If no row is labelled, only texts with no letters are dropped.
    """
    return drop_unidentified(
        docs, train_language_classifier(docs.filter(~in_fold(5, 0)))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Each row is evaluated by its text, not its id."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except examples shared by many owners. Keeps all rows; null sources count as one owner."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct tokenizations per row, seeded by its id. Null or empty text gets one, with no tokens."""
    return sample_segmentations(docs, resolve_tokenizer_path(PIECE_VOCABULARY))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    with eager_shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
