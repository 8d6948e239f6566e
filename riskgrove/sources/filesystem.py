"""File utilities for any file system that Spark can access (local, HDFS, object stores)."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class SharedPath:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        context = spark.sparkContext
        self._jvm = context._jvm
        self._conf = context._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(self._conf)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def uri(self) -> str:
        """Return the URI-encoded path, as it appears in Spark's ``_metadata.file_path``."""
        return self._path.toUri().toString()

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def data_files(self) -> list[str]:
        """List the full paths of the non-hidden files matching this file, directory or glob pattern."""
        matches = self._fs.globStatus(self._path) or []
        entries = [
            entry for match in matches for entry in self._fs.listStatus(match.getPath())
        ]
        paths = [entry.getPath().toString() for entry in entries if entry.isFile()]
        return sorted(
            path for path in paths if not path.rpartition("/")[2].startswith(("_", "."))
        )

    def first_line(self) -> str:
        """Return the first non-blank line without reading the rest of the file, decompressing if needed."""
        stream = self._fs.open(self._path)
        try:
            codecs = self._java(
                "org.apache.hadoop.io.compress.CompressionCodecFactory"
            )(self._conf)
            if codec := codecs.getCodec(self._path):
                stream = codec.createInputStream(stream)
            reader = self._java("java.io.BufferedReader")(
                self._java("java.io.InputStreamReader")(stream, "UTF-8")
            )
            return next(
                (line for line in iter(reader.readLine, None) if line.strip(" \t")), ""
            )
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the entire file into a string. Intended for small files."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Rename to a path on the same file system, failing if the target already exists."""
        target = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"{self._path.toString()} could not be moved to {path}")

    def remove(self) -> None:
        """Delete the path recursively. Use only on uniquely named directories created by this run."""
        self._fs.delete(self._path, True)
