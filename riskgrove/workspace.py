"""Storage for intermediate results that survives executor loss.

Data that a job reads more than once is written to the shared directory configured in
``spark.checkpoint.dir``. This truncates the lineage and ensures every later pass sees exactly the same rows.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Hashable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskgrove.errors import ConfigError
from riskgrove.session import changed_settings, is_local
from riskgrove.sources.filesystem import SharedPath

Schema = str | StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCRATCH_DIR_NAME = f"riskgrove-{uuid.uuid4().hex}"
_own_folders: set[str] = set()


def _local_folder() -> str:
    """Create a local temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="riskgrove-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not is_local(spark):
            raise ConfigError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _local_folder())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this process's scratch directory, under the shared directory."""
    scratch_dir = f"{shared_folder(spark)}/{_SCRATCH_DIR_NAME}"
    _own_folders.add(scratch_dir)
    return f"{scratch_dir}/{purpose}-{uuid.uuid4().hex[:12]}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories, invalidating any DataFrames that read from them."""
    while _own_folders:
        SharedPath(spark, _own_folders.pop()).remove()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed once and later scans can prune columns."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete each query's shuffle files as soon as it finishes instead of waiting for garbage collection.

    For a chain of ``materialize`` steps, executors then only need enough disk for the largest step.
    """
    return changed_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


def checkpoint_and_measure(
    df: DataFrame, metric: Column
) -> tuple[DataFrame, float | int | None]:
    """Checkpoint one iteration's result and compute an aggregate metric over it in the same pass."""
    shared_folder(df.sparkSession)
    observation = Observation()
    checkpointed_df = df.observe(observation, metric.alias("measure")).checkpoint()
    return checkpointed_df, observation.get["measure"]


def as_struct(schema: Schema) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame of fitted values via Arrow, so reading it does not require a Python worker."""
    schema = as_struct(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_group_values(
    df: DataFrame, by: str, group_values: Mapping[Hashable, Sequence], schema: str
) -> DataFrame:
    """Add each group's fitted values as the columns in ``schema``, joining on ``by``. Unmatched groups are dropped.

    ``group_values`` has one entry per model, period or partition, never per row, which bounds the broadcast size.
    """
    lookup_schema = StructType([df.schema[by], *as_struct(schema)])
    lookup_df = local_table(
        df.sparkSession,
        [(group, *row) for group, row in group_values.items()],
        lookup_schema,
    )
    return df.join(F.broadcast(lookup_df), by)
