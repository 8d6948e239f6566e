"""Tests for the command-line interface. All transactions are synthetic."""

import os
import shutil
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import riskgrove
from riskgrove import cli
from riskgrove.plans.catalog import all_queries
from riskgrove.sources.database import DatabaseTable
from riskgrove.sources.store import Store
from tests import tables
from tests.compare import assert_same_rows, sql_rows
from tests.runs import read_exported_rows, read_summary
from tests.tables import HEADER, make_df, line, make_message, make_txn


def command(spark, *args) -> int:
    return cli.execute(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_command_line_screening_and_rescreening(spark, tmp_path, capsys):
    source = tmp_path / "march.csv"
    output = tmp_path / "out"
    source.write_text(
        "\n".join(
            [
                HEADER,
                *(line(nameOrig=f"C{n}", amount=1234567.89 - n**3) for n in range(80)),
            ]
        )
    )
    assert command(spark, "validate", source) == 0
    options = ("--output", output, "--n-estimators", 20, "--contamination-rate", 0.1)
    assert (
        command(
            spark,
            "screen",
            "--csv",
            source,
            "--n-rows-to-load",
            50,
            "--single-precision",
            *options,
        )
        == 0
    )
    assert (
        read_exported_rows(Store(spark, output).latest(), "full_results")[0][
            "total_amount"
        ]
        == "1234567.875"
    )
    assert command(spark, "screen", "--loaded", "--n-rows-to-load", 30, *options) == 0
    assert [
        read_summary(run)["n_customers"] for run in Store(spark, output).versions()
    ] == [50, 30]
    assert (
        command(
            spark,
            "sql",
            "--output",
            output,
            "SELECT concat(count(*), ' rows') FROM transactions",
        )
        == 0
    )
    assert "50 rows" in capsys.readouterr().out


def test_command_line_failures_exit_with_status_1(spark, tmp_path):
    missing_path = tmp_path / "absent.csv"
    output = tmp_path / "out"
    assert command(spark, "validate", missing_path) == 1
    assert command(spark, "screen", "--csv", missing_path, "--output", output) == 1
    assert command(spark, "screen", "--table", missing_path, "--output", output) == 1
    assert command(spark, "screen", "--loaded", "--output", output) == 1
    assert (
        command(
            spark, "screen", "--loaded", "--output", output, "--contamination-rate", 1
        )
        == 1
    )


def test_command_line_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert [text.split()[0] for text in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert (
        command(
            spark, "run", "csv_quarantine", "--data", small_dir, "--output", tmp_path
        )
        == 0
    )
    assert_same_rows(
        Store(spark, tmp_path).latest().read("csv_quarantine"),
        sql_rows(small_dir, "csv_quarantine"),
    )


def test_incremental_merge_deduplicates_messages_and_is_queryable_with_sql(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output = tmp_path / "out"
    save_dir = tmp_path / "saved"
    tables.write(data_dir, wallet_txns=[make_txn("A"), make_txn("C"), make_txn("D")])
    for messages in (
        [make_message(1, "A"), make_message(2, "C")],
        [make_message(1, "A"), make_message(3, "A"), make_message(4, "B")],
    ):
        tables.write(data_dir, txn_feed=messages)
        assert (
            command(
                spark,
                "run",
                "feature_table_merge",
                "--data",
                data_dir,
                "--output",
                output,
            )
            == 0
        )
    statement = (
        "SELECT nameOrig, merge_action, total_transactions FROM feature_table_merge"
    )
    assert (
        command(
            spark.newSession(), "sql", "--output", output, "--save", save_dir, statement
        )
        == 0
    )
    expected = [
        ("A", "UPDATED", 3),
        ("B", "INSERTED", 1),
        ("C", "UPDATED", 2),
        ("D", "UNCHANGED", 1),
    ]
    assert_same_rows(Store(spark, save_dir).latest().read("result"), expected)


def test_screens_database_table(spark, tmp_path):
    replace(DatabaseTable.from_session(spark), name="march").replace(
        make_df(spark, [make_txn("A"), make_txn("A"), make_txn("B")])
    )
    assert (
        command(
            spark,
            "screen",
            "--database-table",
            "march",
            "--output",
            tmp_path,
            "--n-estimators",
            2,
        )
        == 0
    )
    summary = read_summary(Store(spark, tmp_path).latest())
    assert (summary["n_rows"], summary["n_customers"]) == (3, 2)


def test_scoring_new_transactions_reuses_training_cutoffs(spark, tmp_path):
    march_txns = [make_txn(f"C{n}", amount=100.0 + n) for n in range(60)] + [
        make_txn("large", amount=1e6)
    ]
    for month, rows in (("march", march_txns), ("april", march_txns[-2:])):
        tables.write(tmp_path / month, wallet_txns=rows)
    train_dir = tmp_path / "trained"
    score_dir = tmp_path / "scored"
    march_table, april_table = (
        tmp_path / month / "wallet_txns.parquet" for month in ("march", "april")
    )
    assert (
        command(
            spark,
            "screen",
            "--table",
            march_table,
            "--output",
            train_dir,
            "--n-estimators",
            20,
        )
        == 0
    )
    assert (
        command(
            spark,
            "score",
            "--model",
            train_dir,
            "--table",
            april_table,
            "--output",
            score_dir,
        )
        == 0
    )
    before, after = (
        read_exported_rows(Store(spark, output).latest(), "full_results")
        for output in (train_dir, score_dir)
    )
    assert after == before[:2]
    assert [record["risk_level"] for record in after] == ["HIGH", "NORMAL"]


def test_watched_files_are_screened_together(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    landing_dir = tmp_path / "landed"
    output = tmp_path / "out"
    input_dir.mkdir()
    for day in (1, 2):
        (input_dir / f"day{day}.csv").write_text(
            "\n".join([HEADER, line(nameOrig="regular"), line(nameOrig=f"C{day}")])
        )
        assert command(spark, "watch", input_dir, "--output", landing_dir) == 0
    assert (
        command(
            spark,
            "screen",
            "--watched",
            landing_dir,
            "--output",
            output,
            "--n-estimators",
            5,
        )
        == 0
    )
    summary = read_summary(Store(spark, output).latest())
    assert (summary["n_rows"], summary["n_customers"]) == (4, 3)


def test_zipped_package_runs_without_spark_config(spark, tmp_path):
    """In the subprocess, only the driver has the package on its path, and no checkpoint directory is set."""
    package = Path(riskgrove.__file__).parent
    archive = shutil.make_archive(
        str(tmp_path / "library"), "zip", package.parent, package.name
    )
    source = tmp_path / "march.csv"
    source.write_text(
        "\n".join([HEADER, *(line(nameOrig=f"C{n}", amount=n**3) for n in range(80))])
    )
    launcher = f"import sys; sys.path.insert(0, {archive!r}); from riskgrove.cli import main; sys.exit(main())"
    args = [
        "--master",
        "local[2]",
        "--conf",
        "spark.sql.shuffle.partitions=2",
        "--log-file",
        "run.log",
    ]
    args += [
        "screen",
        "--csv",
        str(source),
        "--output",
        str(tmp_path / "out"),
        "--n-estimators",
        "10",
    ]
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", launcher, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=300,
    )
    assert read_summary(Store(spark, tmp_path / "out").latest())["n_customers"] == 80
    assert "Screened 80 customers" in (tmp_path / "run.log").read_text()
