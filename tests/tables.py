"""Test table builders. All names, amounts and malformed lines are synthetic."""

import random
import uuid
from datetime import timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskgrove.functions.steps import STEP_ORIGIN
from riskgrove.schema import (
    FEED_COLUMNS,
    KNOWN_TYPES,
    MONEY_COLUMNS,
    TRANSACTION_COLUMNS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
SCHEMAS = {
    "wallet_txns": {"row_no": "bigint", **TRANSACTION_COLUMNS},
    "txn_feed": FEED_COLUMNS,
    "txn_files": dict(file_id="bigint", file_name="string", header_line="string"),
    "txn_file_lines": dict(line_id="bigint", file_id="bigint", line_text="string"),
    "case_reviews": dict(
        review_id="bigint",
        nameOrig="string",
        reviewed_at="timestamp",
        verdict="string",
        note="string",
    ),
    "run_configs": dict(
        config_id="bigint",
        contamination_rate="double",
        n_estimators="int",
        random_state="int",
        n_rows_to_load="bigint",
        min_transactions_per_customer="int",
    ),
    "saved_forest": dict(
        tree_id="bigint",
        node_no="bigint",
        depth="int",
        n_rows="int",
        feature_index="int",
        cut="double",
    ),
}
HEADER = ",".join(TRANSACTION_COLUMNS)
EDGE_CASE_NAMES = ["", " ", " C1", "C1 ", "c1", "Ｃ1", "C𝟚", "é", "é"]
EDGE_CASE_NAMES += ['C,"old"', '"', "a\\", "two\nlines", "cr\r\nlf", "#7", "NA"]
EDGE_CASE_AMOUNTS = [None, nan, inf, -inf, 0.0, -0.0, -1.0, -250.75, 123_456_789.12]
# Single-tree forest that isolates customers whose maximum amount exceeds 1000.
STUMP = [
    (0, 1, 0, 256, 2, 1000.0),
    (0, 2, 1, 255, None, None),
    (0, 3, 1, 1, None, None),
]


def make_txn(
    sender="A", receiver="X", kind="PAYMENT", amount=100.0, step=1, **overrides
) -> dict:
    """Build a transaction row, defaulting the remaining columns to 0."""
    fields = {
        "nameOrig": sender,
        "nameDest": receiver,
        "type": kind,
        "amount": amount,
        "step": step,
    }
    return dict.fromkeys(TRANSACTION_COLUMNS, 0) | fields | overrides


def make_message(txn_id: int, *args, hours_late: float = 0, **overrides) -> dict:
    """Build a feed message received ``hours_late`` hours after the end of its step."""
    row = make_txn(*args, **overrides)
    return row | {
        "txn_id": txn_id,
        "received_at": STEP_ORIGIN + timedelta(hours=(row["step"] or 0) + hours_late),
    }


def make_review(review_id: int, name, verdict, hour: int | None = 0, note=None) -> dict:
    reviewed_at = None if hour is None else STEP_ORIGIN + timedelta(hours=hour)
    return {
        "review_id": review_id,
        "nameOrig": name,
        "reviewed_at": reviewed_at,
        "verdict": verdict,
        "note": note,
    }


def line(**fields) -> str:
    """Build a CSV line in ``HEADER`` order, inserting the given fields without escaping."""
    return ",".join(str(value) for value in (make_txn() | fields).values())


def _to_arrow_table(table_name: str, rows) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table_name].items()]
    )
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [{"row_no": row_no} | row for row_no, row in enumerate(rows, 1)], schema
    )


def make_df(spark: SparkSession, rows, table_name: str = "wallet_txns") -> DataFrame:
    """Create a DataFrame with the named table's schema. Transactions are numbered in input order."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write(folder, **tables) -> str:
    """Append one Parquet file to each named table in a data directory."""
    for table_name, rows in tables.items():
        path = Path(folder) / f"{table_name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table_name, rows), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def read(folder, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def _edge_case_transactions(rng: random.Random, n: int, steps: range) -> list[dict]:
    """Generate skewed transactions (a third from one account) with occasional edge-case values and duplicates."""
    names = [*EDGE_CASE_NAMES, None, "HUB", *(f"C{i}" for i in range(600))]
    rows = []
    for _ in range(n):
        sender, receiver = (
            names[int(len(names) * rng.random() ** 2)] for _ in range(2)
        )
        amount = (
            rng.choice([500.0, 9999.99, 10000.0])
            if rng.random() < 0.4
            else round(rng.lognormvariate(7, 2), 2)
        )
        old_balance = round(rng.uniform(0, 50_000), 2)
        row = make_txn(
            "HUB" if rng.random() < 1 / 3 else sender,
            "HUB" if rng.random() < 0.1 else receiver,
            rng.choice(
                [
                    *KNOWN_TYPES,
                    *["TRANSFER", "CASH_OUT"] * 4,
                    None,
                    "transfer",
                    "CASH_OUT ",
                    "UNKNOWN",
                    "ALL",
                ]
            ),
            amount,
            rng.choice(steps[:30] if rng.random() < 0.4 else steps),
            oldbalanceOrg=old_balance,
            newbalanceOrig=round(old_balance - amount, 2),
            oldbalanceDest=rng.choice([0.0, 10.0]),
            newbalanceDest=rng.choice([0.0, 10.0, amount]),
            isFraud=int(rng.random() < 0.02),
            isFlaggedFraud=rng.choice([0] * 20 + [1, None]),
        )
        if rng.random() < 0.12:
            row[rng.choice(MONEY_COLUMNS)] = rng.choice(EDGE_CASE_AMOUNTS)
        rows += [row] * rng.choice([1] * 30 + [2, 3])
    return rows


def _edge_case_files() -> tuple[list, list]:
    """Build file and line rows with one file per edge case, so each is validated independently."""
    numbers = [
        "1e3",
        " 2.5 ",
        "+.5",
        "5.",
        "-1E-2",
        "inf",
        " -inf",
        "1e999",
        '"7"',
        "NA",
        '"null"',
        '""',
        "-1.#IND",
    ]
    numbers += [
        "+inf",
        "Inf",
        "Infinity",
        " NA",
        " ",
        "1d",
        "0x10",
        "1_0",
        "1e",
        ".",
        "\t1",
        "１",
        '"1,5"',
        "1 2",
    ]
    integers = [
        "+7",
        " 007 ",
        "-0",
        '"3"',
        "127",
        "128",
        "-128",
        "-129",
        "2147483647",
        "2147483648",
    ]
    integers += ["1.0", "1e1", "", "NaN", "٣"]
    strings = [" a ", '"a,b"', '"a""b"', 'a"b', ' "a"', '"a"b', '"a', '"a" ', '""""']
    strings += ["None", "none", '"#N/A N/A"', "ü𝟚\\"]
    bodies = [[line(amount=text)] for text in numbers] + [
        [line(nameOrig=text)] for text in strings
    ]
    bodies += [
        [line(**{column: text})]
        for text in integers
        for column in ("step", "isFlaggedFraud")
    ]
    bodies += [
        [],
        ["", "   ", line(), line()],
        ["\t"],
        [line() + ","],
        ["1,PAYMENT"],
        [HEADER],
        [line(amount="x", isFraud="y"), line(amount="x", newbalanceDest="y"), line()],
        [line(nameDest='"' + 'long, ""memo"" ' * 5000 + '"')],
    ]
    files = [(HEADER, body) for body in bodies] + [
        (None, [line()]),
        ("", [line()]),
        ("﻿" + HEADER, [line()]),
        (",".join(f'"{name}"' for name in TRANSACTION_COLUMNS), [line()]),
        (
            ",".join(reversed(TRANSACTION_COLUMNS)),
            [",".join(reversed(line().split(",")))],
        ),
        (
            ",".join(reversed(TRANSACTION_COLUMNS)),
            [",".join(reversed(line(step="x", isFraud="y").split(",")))],
        ),
        (HEADER.removesuffix(",isFlaggedFraud"), [line()[:-2]]),
        (HEADER + ',amount,"memo, long"', [line() + ",words", line()]),
        (HEADER + ',"memo', [line()]),
        (HEADER.replace("amount", "Amount").replace("step", " step"), [line()]),
        (HEADER.replace(",", ";"), [line()]),
    ]
    lines = [
        (file_id, text) for file_id, (_, body) in enumerate(files) for text in body
    ] + [(9999, line())]
    return (
        [
            (file_id, f"file_{file_id}.csv", header)
            for file_id, (header, _) in enumerate(files)
        ],
        [(3 * i, file_id, text) for i, (file_id, text) in enumerate(lines)],
    )


def write_edge_case_tables(folder, forest_dir) -> str:
    """Write edge-case data for every table, including a randomly pruned copy of the forest in ``forest_dir``."""
    rng = random.Random(5)
    history = _edge_case_transactions(
        rng, 2000, range(1, 500)
    ) + _edge_case_transactions(rng, 100, range(700, 721))
    history += [
        make_txn("NO_AMOUNTS", None, None, None, oldbalanceOrg=nan),
        make_txn("BOTH_INFINITIES", amount=inf, step=1, oldbalanceOrg=inf),
        make_txn("BOTH_INFINITIES", amount=-inf, step=30, oldbalanceOrg=-inf),
        *(
            make_txn("ALWAYS_THE_SAME", amount=0.1, step=step)
            for step in range(1, 200, 9)
        ),
        *(make_txn("FOUR_OF_FIVE", kind=kind) for kind in ["CASH_OUT"] * 4 + ["DEBIT"]),
    ]
    row_nos = rng.sample(range(-50, 10**7), len(history))
    numbered_txns = [
        row | {"row_no": row_no} for row, row_no in zip(history, row_nos, strict=True)
    ]

    feed = []
    for txn_id, row in enumerate(
        _edge_case_transactions(rng, 1200, range(721, 889))
        + [make_txn("NEWCOMER", step=800)]
    ):
        row = row | {"step": None} if rng.random() < 0.03 else row
        message = make_message(
            txn_id, hours_late=rng.choice([0, 0, 3, 24, 24.0001, 90]), **row
        )
        feed += [message] * rng.choice([1] * 9 + [3])
    rng.shuffle(feed)

    verdicts = [
        "FRAUD",
        "CLEARED",
        "OPEN",
        " fraud ",
        "Cleared",
        "\tOPEN",
        "FRAUDULENT",
        "",
        None,
    ]
    names = [*EDGE_CASE_NAMES, None, "HUB", "STRANGER", "C0", "C1"]
    hours = [None, 730, 730, 900]
    reviews = [
        make_review(
            review_id,
            rng.choice(names),
            rng.choice(verdicts),
            rng.choice(hours),
            rng.choice([None, "seen"]),
        )
        for review_id in range(90)
    ]
    forest = read(forest_dir, "saved_forest")
    for node in rng.sample(forest, 200):
        node[rng.choice(["feature_index", "cut"])] = None

    files, lines = _edge_case_files()
    return write(
        folder,
        wallet_txns=numbered_txns,
        txn_feed=feed,
        txn_files=files,
        txn_file_lines=lines,
        case_reviews=reviews + reviews[::7],
        run_configs=[
            (i, 0.01, 10, 1, limit, 1)
            for i, limit in enumerate([None, -3, 0, 1, 700, 700, 10**12])
        ],
        saved_forest=forest,
    )
