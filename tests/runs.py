"""Helpers for reading the published outputs of a screening run without Spark."""

import csv
import json
from pathlib import Path

from riskgrove.schema import RESULT_COLUMNS


def read_exported_rows(version, export_name: str) -> list[dict]:
    """Read an export with the standard CSV reader. The latest run's exports are at a fixed path in the store root."""
    records = []
    base_dir = (
        version.store.root if version == version.store.latest() else version.folder
    )
    for part_path in sorted(Path(base_dir, "exports", export_name).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file)
            assert tuple(reader.fieldnames) == RESULT_COLUMNS
            records += reader
    return records


def read_summary(version) -> dict:
    return json.loads(Path(version.path("summary.json")).read_text())
