"""Shared readers and column expressions for document tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrove.errors import ConfigError
from riskgrove.session import estimated_bytes
from riskgrove.sources.tables import read_parquet, require_columns

_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
}
_TOKENIZER_ENV_VAR = "TOKENIZER_DIR"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4_000_000
_MIN_TASK_BYTES = 1 << 20
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``benchmark`` or ``labels``, failing fast if the table or a required column is missing."""
    path = f"{data_dir}/{table}.parquet"
    return require_columns(read_parquet(spark, path), _REQUIRED_COLUMNS[table], path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    Text processing is CPU-intensive, so a table too small for Spark to split is repartitioned across the cores.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    size_bytes = estimated_bytes(docs)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * _MIN_TASK_BYTES <= size_bytes < parallelism * _MIN_SPLIT_BYTES:
        return docs.repartition(min(parallelism, size_bytes // _MIN_TASK_BYTES))
    return docs


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get(_TOKENIZER_ENV_VAR)):
        raise ConfigError(
            f"Set {_TOKENIZER_ENV_VAR} to the folder that holds {filename}."
        )
    return Path(tokenizer_dir, filename)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB, unless a size is already configured.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch. Results are unaffected.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def doc_id() -> Column:
    """Return ``doc_id`` cast to long, regardless of its stored integer type."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def row_key() -> Column:
    """Return a composite key of id and text hash that distinguishes documents with null or duplicate ids.

    Rows with the same id and text share a key.
    """
    return F.struct(
        doc_id(), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    ).alias("key")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids match every fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold,
        F.lit(True),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name
