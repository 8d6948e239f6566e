"""Store a corpus as one flat array of token ids, with Elias-Fano encoded document offsets.

The array is sharded at document boundaries, with two files per shard:

- ``<shard>.ids`` holds raw little-endian 16- or 32-bit token ids and can be memory-mapped.
- ``<shard>.idx`` holds a header and two Elias-Fano sequences: document offsets and document ids.
  This takes about two bytes per document, compared with sixteen for arrays of 64-bit integers.

The ``manifest`` Parquet table lists the shards and their global offsets. It is written last and
references only files from successful tasks, so orphaned files from lost executors are never read.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrove.llm.arrays import (
    binary_array,
    split_batches,
    sizes_to_offsets,
    split_balanced_ranges,
    list_array,
)
from riskgrove.llm.corpus import doc_id, configure_arrow_batch_size, sanitize_text
from riskgrove.llm.elias_fano import EliasFano
from riskgrove.llm.tokenizing import TextEncoder
from riskgrove.operators.ordering import with_running_totals
from riskgrove.session import shuffle_partitions
from riskgrove.sources.filesystem import SharedPath
from riskgrove.workspace import materialize

# Magic number, bytes per token id, number of null document ids, minimum document id.
_HEADER = "<8sBIq"
_HEADER_BYTES = struct.calcsize(_HEADER)
_MAGIC = b"RGTOKEF1"
_BLOCK_BYTES = 4 << 20
_BLOCK_TOKENS = 1 << 21
_SHARD_DOCUMENTS = 1 << 18


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return FileSystem.from_uri(Path(uri.removeprefix("file:")))
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class TokenShard:
    """Random-access reader for one shard's documents, indexed from 0. Training jobs can use it without Spark."""

    def __init__(self, uri: str):
        self._files, self._path = _resolve_filesystem(uri)
        with self._files.open_input_stream(f"{self._path}.idx") as index:
            magic, byte_width, self._n_unnamed, self._first_id = struct.unpack(
                _HEADER, index.read(_HEADER_BYTES)
            )
            if magic != _MAGIC:
                raise ValueError(f"{uri}.idx is not the index of a token shard")
            self._starts = EliasFano.read(index)
            self._doc_ids = EliasFano.read(index)
        self._dtype = np.dtype(f"<u{byte_width}")

    def __len__(self) -> int:
        return self._starts.size - 1

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Return the shard-local token offsets of documents ``[start, stop)``, plus the end offset of the last one."""
        return self._starts.select(np.arange(start, stop + 1)).view(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ids of documents ``[start, stop)``."""
        indices = np.arange(start, stop) - self._n_unnamed
        non_null_ids = (
            self._doc_ids.select(indices[indices >= 0]).view(np.int64) + self._first_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(indices) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Fetch the token ids of documents ``[start, stop)`` in a single read."""
        start_byte, end_byte = (
            int(offset) * self._dtype.itemsize
            for offset in self._starts.select([start, stop])
        )
        with self._files.open_input_file(f"{self._path}.ids") as ids:
            return np.frombuffer(
                ids.read_at(end_byte - start_byte, start_byte),
                self._dtype,
                (end_byte - start_byte) // self._dtype.itemsize,
            )


def _serialize_index(doc_ids: pa.Array, lengths: np.ndarray, byte_width: int) -> bytes:
    non_null_ids = doc_ids.drop_null().to_numpy()
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    sequences = (sizes_to_offsets(lengths), (non_null_ids - first_id).view(np.uint64))
    header = struct.pack(_HEADER, _MAGIC, byte_width, doc_ids.null_count, first_id)
    return header + b"".join(
        EliasFano.encode(sequence).to_bytes() for sequence in sequences
    )


def _write_shard(
    uri: str,
    blocks: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    shard_tokens: int,
) -> dict:
    """Write from ``blocks`` until the shard is full, leaving the rest of the iterator unconsumed."""
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path.rpartition("/")[0])
    doc_ids = []
    lengths = []
    n_documents = 0
    n_tokens = 0
    with fs.open_output_stream(f"{path}.ids") as out:
        for block in blocks:
            ids, offsets = encoder.encode(block["text"])
            out.write(
                np.insert(ids, offsets[1:], eos_id)
                .astype(encoder.dtype.newbyteorder("<"))
                .tobytes()
            )
            doc_ids += block["doc_id"].to_pylist()
            lengths.append(np.diff(offsets) + 1)
            n_documents, n_tokens = n_documents + len(block), n_tokens + len(ids) + len(
                block
            )
            if n_tokens >= shard_tokens or n_documents >= _SHARD_DOCUMENTS:
                break
    with fs.open_output_stream(f"{path}.idx") as out:
        out.write(
            _serialize_index(
                pa.array(doc_ids, pa.int64()),
                np.concatenate(lengths),
                encoder.dtype.itemsize,
            )
        )
    return {"n_documents": n_documents, "n_tokens": n_tokens}


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str | Path,
    eos_id: int,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

    All rows are stored, including duplicates. A null or empty text is stored as just ``eos_id``. Null ids sort
    first, and rows with equal ids are ordered by text hash. Empty input produces an empty store.

    Args:
        store_dir: Output directory, accessible to all executors. Raises ``FileExistsError`` if it contains a store.
        tokenizer_path: Path to a ``tokenizers`` file, read only on the driver.
        shard_tokens: Target tokens per shard. A shard is closed after the first block that reaches this total.
    """
    spark = docs.sparkSession
    if SharedPath(spark, f"{store_dir}/manifest").exists():
        raise FileExistsError(f"{store_dir} already holds a token store")
    root = SharedPath(spark, store_dir).qualified()
    configure_arrow_batch_size(spark)
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"), eos_id)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = split_batches(batches, _BLOCK_BYTES)
        for shard_idx, block in enumerate(blocks):
            shard = f"shard-{block['part'][0].as_py():07d}-{shard_idx:05d}-{uuid.uuid4().hex[:8]}"
            counts = _write_shard(
                f"{root}/{shard}",
                chain([block], blocks),
                encoder.value,
                eos_id,
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist([{"shard": shard, **counts}])

    sorted_docs = docs.select(doc_id(), sanitize_text()).orderBy(
        "doc_id", F.xxhash64("text")
    )
    partitioned = sorted_docs.withColumn("part", F.spark_partition_id())
    shards = materialize(
        partitioned.mapInArrow(
            write_partition, "shard string, n_documents long, n_tokens long"
        ),
        "shards",
    )
    manifest = with_running_totals(shards, ["shard"], {"stop": "n_tokens"})
    manifest.selectExpr(*shards.columns, "stop - n_tokens AS start").write.parquet(
        f"{store_dir}/manifest"
    )


def read_token_store(
    spark: SparkSession, store_dir: str, packed: bool = False
) -> DataFrame:
    """Read each stored document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an integer array or, if ``packed``, a binary column of little-endian 32-bit integers.
    """
    root = SharedPath(spark, store_dir).qualified()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(f"{root}/{entry['shard']}")
            doc_offsets = shard.bounds(0, len(shard))
            for start, stop in split_balanced_ranges(
                np.diff(doc_offsets), _BLOCK_TOKENS
            ):
                ids = shard.tokens(start, stop).astype("<i4")
                offsets = doc_offsets[start : stop + 1] - doc_offsets[start]
                token_ids = (
                    binary_array(ids, 4 * offsets).cast(pa.binary())
                    if packed
                    else list_array(ids, offsets)
                )
                columns = [
                    shard.doc_ids(start, stop),
                    entry["start"] + doc_offsets[start:stop],
                    np.diff(offsets),
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )

    manifest = spark.read.parquet(f"{store_dir}/manifest")
    n_partitions = max(1, min(manifest.count(), shuffle_partitions(spark)))
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return manifest.repartitionByRange(n_partitions, "shard").mapInArrow(
        read_shards, schema
    )
