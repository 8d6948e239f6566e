"""Deliveries of CSV files, read from a file system or from landing tables."""

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from riskgrove.operators.joins import lookup_join
from riskgrove.operators.ordering import ROW_INDEX_IN_PARTITION
from riskgrove.session import run_concurrently
from riskgrove.sources.filesystem import SharedPath, escape_glob
from riskgrove.sources.tables import FILE_LINES, FILES, read_table
from riskgrove.workspace import local_table

FILE_SCHEMA = "file_id bigint, file_name string, header_line string"
# Header reads are I/O-bound, so many run concurrently.
_HEADER_READ_CONCURRENCY = 32
# Compression formats that only Hadoop's codecs can read.
_HADOOP_ONLY_EXTENSIONS = (".deflate", ".snappy", ".lz4", ".lzo")


@dataclass(frozen=True)
class Delivery:
    """A batch of CSV files, represented as two DataFrames.

    Attributes:
        files: ``file_id``, ``file_name`` and ``header_line``, which is null for a missing file.
        lines: ``file_id``, ``line_text`` and ``line_id``, which increases monotonically within a file.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Delivery":
        """Create a delivery from files already ingested line by line into landing tables."""
        return cls(
            read_table(spark, data_dir, FILES), read_table(spark, data_dir, FILE_LINES)
        )

    @classmethod
    def from_paths(cls, spark: SparkSession, patterns: Iterable[str]) -> "Delivery":
        """Create a delivery from file paths, directories or glob patterns.

        Files may be compressed. Only their headers are read eagerly.
        """
        matches = {
            pattern: SharedPath(spark, pattern).data_files()
            for pattern in map(str, patterns)
        }
        missing_paths = [pattern for pattern, paths in matches.items() if not paths]
        return cls.from_files(
            spark, list(chain.from_iterable(matches.values())), missing_paths
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        missing_paths: Iterable[str] = (),
        first_file_id: int = 1,
    ) -> "Delivery":
        """Create a delivery from the full paths of existing files plus ``missing_paths``, assigning IDs in order."""
        headers = _read_headers(spark, paths) | dict.fromkeys(missing_paths)
        rows = [
            (file_id, *header)
            for file_id, header in enumerate(headers.items(), first_file_id)
        ]
        files = local_table(spark, rows, FILE_SCHEMA)
        return cls(
            files,
            _read_lines(
                spark, {path: file_id for file_id, path, header in rows if header}
            ),
        )


def _read_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Read the first non-blank line of each file on the executors, without scanning the rest.

    Spark's built-in readers can't stop after one line, so the tasks use PyArrow. Files that PyArrow
    can't access or decompress are read on the driver through Hadoop instead.
    """

    def read_first_line(uri: str) -> str | None:
        if uri.endswith(_HADOOP_ONLY_EXTENSIONS):
            return None
        try:
            location = (
                Path(uri.removeprefix("file:"))
                if uri.startswith("file:")
                else uri.replace("s3a:", "s3:", 1)
            )
            fs, path = FileSystem.from_uri(location)
            with io.TextIOWrapper(
                fs.open_input_stream(path), "utf-8", "replace"
            ) as stream:
                return next(
                    (line.rstrip("\n") for line in stream if line.strip(" \t\n")), ""
                )
        except (OSError, pa.ArrowException):
            return None

    def add_header_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "header",
                pa.array(map(read_first_line, batch["path"].to_pylist()), pa.string()),
            )

    paths_df = local_table(spark, ([path] for path in paths), "path string")
    headers = dict(
        paths_df.mapInArrow(add_header_column, "path string, header string").collect()
    )
    fallback_paths = [path for path in paths if headers[path] is None]
    lines = run_concurrently(
        spark,
        (SharedPath(spark, path).first_line for path in fallback_paths),
        _HEADER_READ_CONCURRENCY,
    )
    return {path: headers[path] for path in paths} | dict(
        zip(fallback_paths, lines, strict=True)
    )


def _read_lines(spark: SparkSession, file_ids: Mapping[str, int]) -> DataFrame:
    if not file_ids:
        return local_table(
            spark, [], "line_id bigint, file_id bigint, line_text string"
        )
    # With a delimiter that can't occur within a line, the reader only drops each file's header and blank lines.
    raw_lines = spark.read.schema("line_text string").csv(
        list(map(escape_glob, file_ids)), header=True, sep="\r", quote=""
    )
    # The byte offset orders splits within a file, and the row index in the partition orders lines within a split.
    lines = raw_lines.selectExpr(
        f"shiftleft(_metadata.file_block_start, 20) + ({ROW_INDEX_IN_PARTITION}) AS line_id",
        "_metadata.file_path AS uri",
        "line_text",
    )
    uris = [
        (SharedPath(spark, path).uri(), file_id) for path, file_id in file_ids.items()
    ]
    with_file_id = lookup_join(
        lines,
        local_table(spark, uris, "uri string, file_id bigint"),
        ["uri"],
        spread_by="line_id",
    )
    return with_file_id.select("line_id", "file_id", "line_text")
