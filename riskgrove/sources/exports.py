"""Sorted CSV exports for the compliance team.

An export is a directory of part files, each with a header. Rows are globally sorted when the parts
are read in file name order, so no single task has to write the whole export.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskgrove.operators.grading import filter_alerts, risk_sort_order
from riskgrove.operators.reports import volume_sort_order, with_volume
from riskgrove.schema import CUSTOMER, RESULT_COLUMNS

ALERTS = "alerts"
FULL_RESULTS = "full_results"

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace in names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_alerts(graded: DataFrame, path: str) -> None:
    """Export the flagged customers in descending order of risk."""
    filter_alerts(graded).select(*RESULT_COLUMNS).orderBy(*risk_sort_order()).write.csv(
        path, **_CSV_OPTIONS
    )


def write_full_results(graded: DataFrame, path: str) -> None:
    """Export all customers in descending order of volume."""
    with_volume(graded).orderBy(*volume_sort_order()).select(*RESULT_COLUMNS).write.csv(
        path, **_CSV_OPTIONS
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export, adding each record's 1-based position as ``record_no``."""
    # A quoted name may span lines. In multiLine mode each part file is read sequentially by one task.
    records = spark.read.schema(schema).csv(
        path, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    with_part = records.selectExpr("_metadata.file_name AS part", "*")
    part_counts = dict(sorted(with_part.groupBy("part").count().collect()))
    start_offsets = dict(
        zip(part_counts, accumulate(part_counts.values(), initial=1), strict=False)
    )

    def add_record_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_offsets = dict(start_offsets)
        for batch in batches:
            record_numbers = []
            for part, n_records in (
                entry.values() for entry in batch["part"].value_counts().to_pylist()
            ):
                record_numbers.append(next_offsets[part] + np.arange(n_records))
                next_offsets[part] += n_records
            yield batch.set_column(
                0, "record_no", pa.array(np.concatenate(record_numbers))
            )

    numbered = with_part.mapInArrow(
        add_record_numbers, records.selectExpr("0L AS record_no", "*").schema
    )
    # The reader parses empty strings as null. Customer names are never null, so restore the empty string.
    return numbered.fillna({CUSTOMER: ""})
