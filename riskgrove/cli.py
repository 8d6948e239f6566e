"""Command-line interface for ``python -m riskgrove``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from functools import partial

from pyspark.sql import SparkSession

from riskgrove.config import DEFAULTS, ScreeningConfig
from riskgrove.errors import ScreeningError
from riskgrove.plans.catalog import all_queries
from riskgrove.plans.screening import audit, job
from riskgrove.session import build_session
from riskgrove.sources.csv_files import require_valid_headers
from riskgrove.sources.database import URL_SETTING, DatabaseTable
from riskgrove.sources.deliveries import Delivery
from riskgrove.sources.store import Store
from riskgrove.sources.tables import attach_tables, read_parquet
from riskgrove.streaming.ingest import ingest_folder
from riskgrove.workspace import materialize, release_scratch

log = logging.getLogger("riskgrove")

_NUMERIC_SETTINGS = (
    ("contamination_rate", float, "share of customers to flag"),
    ("n_estimators", int, "number of trees"),
    ("random_state", int, "fixes every random choice"),
    ("n_rows_to_load", int, "use only the first rows"),
    ("min_transactions_per_customer", int, "leave out customers with fewer rows"),
    ("max_samples", int, "customers per tree"),
)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    require_valid_headers(Delivery.from_paths(spark, args.paths).files)
    log.info("All files exist and name the required columns")


def _run_screening(spark: SparkSession, args: argparse.Namespace) -> None:
    config = ScreeningConfig(
        **{field.name: getattr(args, field.name) for field in fields(ScreeningConfig)}
    )
    output = Store(spark, args.output)
    if args.csv:
        audit.screen_with_audit_log(
            partial(Delivery.from_paths, spark, args.csv), output, config
        )
    elif args.file_tables:
        audit.screen_with_audit_log(
            partial(Delivery.from_tables, spark, args.file_tables), output, config
        )
    elif args.watched:
        job.screen_table(
            Store(spark, args.watched).appended(job.TRANSACTIONS), output, config
        )
    elif args.table:
        job.screen_table(read_parquet(spark, args.table), output, config)
    elif args.database_table:
        transactions = replace(
            DatabaseTable.from_session(spark), name=args.database_table
        ).read(spark)
        job.screen_table(materialize(transactions, "transactions"), output, config)
    else:
        job.screen_load(job.current_load(output), output, config)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    job.screen_with_previous_run(
        Store(spark, args.model).latest(),
        read_parquet(spark, args.table),
        Store(spark, args.output),
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    for store in (Store(spark, output_dir) for output_dir in args.output):
        if not attach_tables(store):
            job.read_load_transactions(job.current_load(store)).createOrReplaceTempView(
                job.TRANSACTIONS
            )
    result = spark.sql(args.statement)
    if args.save:
        result = Store(spark, args.save).replace(args.name, result)
    result.show(args.show, truncate=False)


def _show_log(spark: SparkSession, args: argparse.Namespace) -> None:
    audit_log = audit.run_log(Store(spark, args.output))
    entries = audit_log.refused_files() if args.refused else audit_log.runs()
    entries.orderBy("entry_no", ascending=False).show(
        args.show, truncate=False, vertical=not args.refused
    )


def _watch_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest_folder(
        spark, args.folder, Store(spark, args.output), args.every
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = all_queries()[args.query]
    output = Store(spark, args.output)
    is_stateful = "output_dir" in inspect.signature(query).parameters
    result = query(
        spark,
        args.data,
        **({"output_dir": output.child("state").root} if is_stateful else {}),
    )
    output.replace(args.query, result).show(args.show, truncate=False)
    log.info("Stored in %s", output.latest().path(args.query))


def _add_screen_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--csv", nargs="+", metavar="PATH", help="CSV files, folders or glob patterns"
    )
    source.add_argument(
        "--file-tables",
        metavar="DIR",
        help="data folder with txn_files and txn_file_lines",
    )
    source.add_argument("--table", metavar="PATH", help="Parquet table of transactions")
    source.add_argument(
        "--database-table",
        metavar="NAME",
        help=f"a loaded table of the database in {URL_SETTING}",
    )
    source.add_argument(
        "--watched", metavar="DIR", help="the output folder of the watch command"
    )
    source.add_argument(
        "--loaded",
        action="store_true",
        help="the transactions that an earlier run stored in --output",
    )
    parser.add_argument("--output", required=True, metavar="DIR")
    for name, arg_type, help_text in _NUMERIC_SETTINGS:
        option = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULTS, name)
        parser.add_argument(
            option,
            type=arg_type,
            default=default,
            metavar="N",
            help=f"{help_text} (default: {default})",
        )
    parser.add_argument(
        "--single-precision",
        action="store_true",
        help="round money to 32-bit floats first",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand that needs Spark registers its handler as ``action``."""
    parser = argparse.ArgumentParser(
        prog="riskgrove", description="Screen payment customers for unusual behaviour."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit or spark-defaults.conf",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument("--log-file", help="also append the log to this local file")
    commands = parser.add_subparsers(dest="command", required=True)

    commands.add_parser("list", help="list the queries")

    validate_cmd = commands.add_parser(
        "validate", help="check that CSV files exist and name the required columns"
    )
    validate_cmd.add_argument("paths", nargs="+", metavar="PATH")
    validate_cmd.set_defaults(action=_validate)

    screen_cmd = commands.add_parser(
        "screen", help="run the whole screening and publish alerts, reports and model"
    )
    _add_screen_options(screen_cmd)
    screen_cmd.set_defaults(action=_run_screening)

    score_cmd = commands.add_parser(
        "score", help="screen a table with the model and cuts of an earlier screening"
    )
    score_cmd.add_argument(
        "--model",
        required=True,
        metavar="DIR",
        help="the output folder of that screening",
    )
    score_cmd.add_argument(
        "--table", required=True, metavar="PATH", help="Parquet table of transactions"
    )
    score_cmd.add_argument("--output", required=True, metavar="DIR")
    score_cmd.set_defaults(action=_score)

    sql_cmd = commands.add_parser(
        "sql",
        help="query stored results, or the 'transactions' of a screening of files",
    )
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument(
        "--output",
        required=True,
        action="append",
        metavar="DIR",
        help="an output folder to query",
    )
    sql_cmd.add_argument(
        "--save", metavar="DIR", help="store the result in this output folder"
    )
    sql_cmd.add_argument(
        "--name",
        default="result",
        help="the table name to store it under (default: result)",
    )
    sql_cmd.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print (default: 20)"
    )
    sql_cmd.set_defaults(action=_run_sql)

    log_cmd = commands.add_parser(
        "log", help="show the audit log of the screenings of files, latest first"
    )
    log_cmd.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="the output folder of those screenings",
    )
    log_cmd.add_argument(
        "--refused",
        action="store_true",
        help="list the refused files instead of the runs",
    )
    log_cmd.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print (default: 20)"
    )
    log_cmd.set_defaults(action=_show_log)

    watch_cmd = commands.add_parser(
        "watch", help="check and load CSV files as they are moved into a folder"
    )
    watch_cmd.add_argument("folder")
    watch_cmd.add_argument("--output", required=True, metavar="DIR")
    watch_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; by default it stops once caught up",
    )
    watch_cmd.set_defaults(action=_watch_folder)

    run_cmd = commands.add_parser("run", help="run one query and store its result")
    run_cmd.add_argument("query", choices=all_queries(), metavar="QUERY")
    run_cmd.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="folder of the service's Parquet tables",
    )
    run_cmd.add_argument("--output", required=True, metavar="DIR")
    run_cmd.add_argument(
        "--show", type=int, default=10, metavar="N", help="rows to print (default: 10)"
    )
    run_cmd.set_defaults(action=_run_query)
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command in the given session. Return exit code 1 for invalid input or configuration, else 0."""
    try:
        args.action(spark, args)
    except (ScreeningError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    file_handlers = (
        [logging.FileHandler(args.log_file, encoding="utf-8")] if args.log_file else []
    )
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s",
        handlers=[logging.StreamHandler(), *file_handlers],
    )
    log.setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.partition("=")[::2] for setting in args.conf)
    )
    try:
        return execute(spark, args)
    finally:
        release_scratch(spark)
        spark.stop()
