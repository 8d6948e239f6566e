"""Tests for CSV validation and loading. All lines are synthetic, and many are deliberately malformed."""

import gzip
import zlib
from math import inf

import pytest

from riskgrove.errors import LoadError, MissingColumnsError
from riskgrove.plans.ingest.queries import csv_load
from riskgrove.plans.screening.job import (
    current_load,
    load_files,
    read_load_transactions,
)
from riskgrove.sources.csv_files import bad_lines, check_headers, require_valid_headers
from riskgrove.sources.deliveries import Delivery
from riskgrove.sources.filesystem import SharedPath
from riskgrove.sources.store import Store
from tests import tables
from tests.tables import HEADER, make_df, line


def make_single_file_tables(lines: list[str], header: str = HEADER) -> dict:
    line_rows = [(line_id, 1, text) for line_id, text in enumerate(lines)]
    return {"txn_files": [(1, "a.csv", header)], "txn_file_lines": line_rows}


def test_bad_lines_report_reason_and_column(spark):
    cases = {
        line(): None,
        "   ": None,
        line(amount=" 1e3 ", step="+01", nameOrig='"a,""b"""', nameDest='c"d'): None,
        line() + ",": ("MALFORMED", None),
        line(nameOrig='"open', step="x"): ("MALFORMED", None),
        line(nameOrig='"closed" early'): ("MALFORMED", None),
        line(amount="abc", isFraud=""): ("BAD_INTEGER", "isFraud"),
        line(step="2147483648", isFraud="128"): ("BAD_INTEGER", "step"),
        line(isFlaggedFraud="1.0"): ("BAD_INTEGER", "isFlaggedFraud"),
        "5,PAYMENT,1.0": ("BAD_INTEGER", "isFraud"),
        line(amount="Infinity", oldbalanceOrg="x"): ("BAD_NUMBER", "amount"),
        line(newbalanceDest='"1,204.50"'): ("BAD_NUMBER", "newbalanceDest"),
    }
    delivery = Delivery(
        *(
            make_df(spark, rows, table)
            for table, rows in make_single_file_tables(list(cases)).items()
        )
    )
    actual = {
        row.line_text: (row.reason, row.column_name)
        for row in bad_lines(delivery).collect()
    }
    assert actual == {text: error for text, error in cases.items() if error}


def test_casts_values_and_preserves_strings(spark, tmp_path):
    numeric_fields = {"step": " 7", "amount": "1234567.89", "oldbalanceOrg": "-inf"}
    lines = [
        line(type=" debit ", nameOrig='"a,""b"""', nameDest='"NA"', **numeric_fields)
    ]
    row = csv_load(
        spark, tables.write(tmp_path, **make_single_file_tables(lines))
    ).first()
    assert row[:8] == (1, 7, " debit ", 1234567.89, 'a,"b"', -inf, 0, None)


def test_missing_files_and_missing_columns_raise_different_errors(spark, tmp_path):
    (tmp_path / "wrong.csv").write_text(HEADER.replace("amount", "Amount"))
    (tmp_path / "header_only.csv").write_text(HEADER)
    require_valid_headers(
        Delivery.from_paths(spark, [tmp_path / "header_only.csv"]).files
    )
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        require_valid_headers(
            Delivery.from_paths(spark, [tmp_path / "absent.csv"]).files
        )
    with pytest.raises(MissingColumnsError) as exc_info:
        require_valid_headers(Delivery.from_paths(spark, [tmp_path / "*.csv"]).files)
    assert exc_info.value.columns == ("amount",)


def test_directory_load_accepts_valid_files_and_rejects_invalid_files(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "March files"
    input_dir.mkdir()
    reordered_lines = [
        ",".join(reversed(text.split(",")))
        for text in (HEADER, line(nameOrig="reordered"))
    ]
    files = {
        "a [1] 100%.csv": f"﻿{HEADER}\r\n{line(nameOrig='ação')}\r\n\r\n  \r\n".encode(),
        "b ü.csv": "\n".join(["", *reordered_lines]).encode(),
        "c.csv.gz": gzip.compress(f"{HEADER}\n{line(nameOrig='packed')}\n".encode()),
        "d.csv": f"{HEADER}\n{line()}\n{HEADER}\n".encode(),
        "e.csv": b"",
        "_notes": b"not data",
    }
    for name, content in files.items():
        (input_dir / name).write_bytes(content)
    store = Store(spark, tmp_path / "out")
    loaded_df = read_load_transactions(
        load_files(
            Delivery.from_paths(spark, [input_dir, tmp_path / "late.csv"]), store
        )
    )
    assert [row.nameOrig for row in loaded_df.orderBy("file_id").collect()] == [
        "ação",
        "reordered",
        "packed",
    ]
    assert [
        row.line_text
        for row in store.child("loads").latest().read("bad_lines").collect()
    ] == [HEADER]
    for rejection_message in (
        "d.csv: 1 unreadable line(s), first BAD_INTEGER in step",
        "e.csv: the header lacks step,",
        "late.csv: the file",
    ):
        assert rejection_message in caplog.text


def test_row_limit_follows_file_order_across_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8192",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, steps in (("a.csv", range(1000)), ("b.csv", range(1000, 2500))):
        (tmp_path / name).write_text(
            "\n".join([HEADER, *(line(step=step) for step in steps)])
        )
    delivery = Delivery.from_paths(spark, [tmp_path / "*.csv"])
    assert delivery.lines.rdd.getNumPartitions() > 8
    loaded_df = read_load_transactions(
        load_files(delivery, Store(spark, tmp_path / "out"), n_rows_to_load=1777)
    )
    assert [
        row.step for row in loaded_df.orderBy("file_id", "line_id").collect()
    ] == list(range(1777))


def test_no_transactions_are_stored_when_all_files_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{line(amount='abc')}\n")
    store = Store(spark, tmp_path / "out")
    with pytest.raises(LoadError):
        load_files(Delivery.from_paths(spark, [tmp_path / "a.csv"]), store)
    assert store.child("loads").latest().read("bad_lines").count() == 1
    with pytest.raises(FileNotFoundError):
        current_load(store)


def test_load_reads_each_line_once(spark, tmp_path, recorded):
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *[line()] * 5000]))
    with recorded() as metrics:
        load_files(
            Delivery.from_paths(spark, [tmp_path / "a.csv"]),
            Store(spark, tmp_path / "out"),
        )
    assert 5000 <= metrics.rows_read < 5100


def test_headers_are_read_on_executors_unless_codec_requires_hadoop(
    spark, tmp_path, monkeypatch
):
    for name, compress in {
        "a.csv": bytes,
        "b.csv.gz": gzip.compress,
        "c.csv.deflate": zlib.compress,
    }.items():
        (tmp_path / name).write_bytes(compress(f" \r\n{HEADER}\r{line()}".encode()))
    opened_uris = []
    first_line = SharedPath.first_line
    monkeypatch.setattr(
        SharedPath,
        "first_line",
        lambda path: opened_uris.append(path.uri()) or first_line(path),
    )
    assert [
        row.header_line
        for row in Delivery.from_paths(spark, [tmp_path]).files.collect()
    ] == [HEADER] * 3
    assert opened_uris == [f"file:{tmp_path}/c.csv.deflate"]


def test_only_unclosed_quote_invalidates_entire_header(spark):
    cases = {
        f'{HEADER},"memo" ': "",
        f'"a,b"c,{HEADER},me"mo': "",
        HEADER.replace("amount", '"amount"'): "",
        HEADER.replace("amount", '"amount" '): "amount",
        f'{HEADER},"memo': HEADER.removesuffix(",isFlaggedFraud"),
    }
    files_df = make_df(
        spark,
        [(file_id, "a.csv", header) for file_id, header in enumerate(cases)],
        "txn_files",
    )
    assert [
        row.missing_columns
        for row in check_headers(files_df).orderBy("file_id").collect()
    ] == list(cases.values())
