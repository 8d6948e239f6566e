"""Tests that the audit log records every file screening run with its metrics or failure cause."""

from collections import Counter

import pytest

from riskgrove.cli import build_parser, execute
from riskgrove.config import ScreeningConfig
from riskgrove.errors import LoadError
from riskgrove.plans.screening.audit import run_log
from riskgrove.plans.screening.queries import screening_run_record
from riskgrove.sources.store import Store
from tests import tables
from tests.runs import read_exported_rows
from tests.tables import HEADER, line


def test_run_record_matches_exports_and_rerun_appends_identical_record(spark, tmp_path):
    lines = [line(nameOrig=f"C{n}", amount=100 + n) for n in range(48)]
    lines += [line(nameOrig="BIG", type="CASH_OUT", amount=1e9, isFraud=1)] * 2
    data_dir = tables.write(
        tmp_path / "data",
        txn_files=[
            (1, "good.csv", HEADER),
            (2, "absent.csv", None),
            (3, "bad.csv", HEADER),
        ],
        txn_file_lines=[
            *((n, 1, text) for n, text in enumerate(lines)),
            (99, 3, line(amount="ten")),
        ],
    )
    store = Store(spark, tmp_path / "out")
    config = ScreeningConfig(n_estimators=20)
    [record] = screening_run_record(spark, data_dir, store.root, config).collect()
    assert record[:13] == pytest.approx(
        (1, 2, 50, 0.04, 49, 0, 0, 11, 0, round((6 / 11) ** 0.5, 4), 48, 1, 1 / 49)
    )
    level_counts = Counter(
        alert["risk_level"] for alert in read_exported_rows(store.latest(), "alerts")
    )
    assert record[13:] == (
        level_counts["HIGH"],
        level_counts["MEDIUM"],
        level_counts["LOW"],
        1,
        1.0,
    )

    assert screening_run_record(spark, data_dir, store.root, config).collect() == [
        record
    ]
    first, second = run_log(store).runs().orderBy("entry_no").collect()
    assert first.logged_at < second.logged_at and first.run_path != second.run_path
    assert first.alerts_path == second.alerts_path == f"{store.root}/exports/alerts"
    assert spark.read.csv(second.full_results_path, header=True).count() == 49
    rejected_df = (
        run_log(store).refused_files().select("entry_no", "file_name", "cause")
    )
    causes = {
        "absent.csv": "the file does not exist",
        "bad.csv": "1 unreadable line(s), first BAD_NUMBER in amount",
    }
    assert sorted(rejected_df.collect()) == [
        (entry_no, *cause) for entry_no in (0, 1) for cause in causes.items()
    ]


def test_failures_are_logged_with_their_causes(spark, tmp_path, capsys):
    store = Store(spark, tmp_path / "out")
    data_dir = tables.write(
        tmp_path / "data", txn_files=[(1, "short.csv", "step,type")], txn_file_lines=[]
    )
    with pytest.raises(LoadError, match="no customers"):
        screening_run_record(spark, data_dir, store.root)
    with pytest.raises(FileNotFoundError):
        screening_run_record(spark, str(tmp_path / "nowhere"), store.root)

    entries = run_log(store).runs().orderBy("entry_no").collect()
    actual = [
        (entry.status, entry.cause.partition(":")[0], entry.n_files_refused)
        for entry in entries
    ]
    assert actual == [("FAILED", "LoadError", 1), ("FAILED", "FileNotFoundError", None)]
    assert (
        execute(
            spark,
            build_parser().parse_args(["log", "--output", store.root, "--refused"]),
        )
        == 0
    )
    assert capsys.readouterr().out.count("the header lacks amount") == 1
