"""Parallel JDBC reads and writes for the transactions table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrove.errors import ConfigError, LoadError
from riskgrove.functions.numbers import finite_or_null
from riskgrove.schema import MONEY_COLUMNS, TRANSACTION_COLUMNS
from riskgrove.session import is_local, shuffle_partitions

log = logging.getLogger(__name__)

URL_SETTING = "spark.riskgrove.jdbc.url"
BATCH_SIZE = 10_000

# Many databases reject NaN and infinity. They are stored as null, and this column has one marker per money column.
_MARKERS_COLUMN = "nonfinite_marks"
_MARKER_VALUES = {"N": "NaN", "+": "inf", "-": "-inf"}
_NO_MARKER = "."
_BACKTICK_DIALECTS = ("jdbc:mysql:", "jdbc:mariadb:")


@dataclass(frozen=True)
class DatabaseTable:
    """A table of transactions with a unique ``row_no``.

    Attributes:
        url: JDBC URL, which must be reachable from every executor.
        name: The table's name in the database.
        options: Additional JDBC options, such as the user.
        max_connections: Maximum number of concurrent database connections.
    """

    url: str = field(repr=False)
    name: str = "transactions"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 32

    @classmethod
    def from_session(cls, spark: SparkSession) -> "DatabaseTable":
        """The database named in ``spark.riskgrove.jdbc.url``.

        A local session without that setting gets an in-memory database of the embedded Derby
        that ships with Spark. No other process can see it, so it serves for trials only.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        if not is_local(spark):
            raise ConfigError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        log.warning(
            "%s is not set; using a temporary database inside this process", URL_SETTING
        )
        # Derby inserts into one page at a time, so more connections would only add contention.
        return cls("jdbc:derby:memory:riskgrove;create=true", max_connections=4)

    def _options(self, spark: SparkSession) -> dict:
        n_connections = min(self.max_connections, shuffle_partitions(spark))
        return {
            **self.options,
            "url": self.url,
            "dbtable": self.name,
            "numPartitions": n_connections,
        }

    def replace(self, transactions: DataFrame) -> DataFrame:
        """Overwrite the table in batches of 10,000 rows, verify the row count, and return the stored rows."""
        spark = transactions.sparkSession
        n_rows = transactions.count()
        writer = _encode(transactions).write.format("jdbc").mode("overwrite")
        writer.options(**self._options(spark), batchsize=BATCH_SIZE).save()
        stored, n_stored = self._scan(spark)
        if n_stored > n_rows:
            stored = self.read(spark)
            n_stored = stored.count()
        if n_stored != n_rows:
            raise LoadError(
                f"Table {self.name} holds {n_stored} rows after a load of {n_rows}."
            )
        log.info("Table %s now holds %d rows", self.name, n_stored)
        return stored

    def read(self, spark: SparkSession) -> DataFrame:
        """Read and deduplicate the rows. A task that is retried after committing inserts its rows twice."""
        stored, _ = self._scan(spark)
        return stored.distinct()

    def _scan(self, spark: SparkSession) -> tuple[DataFrame, int]:
        """Return the table, range-partitioned on ``row_no``, and its row count. The bounds query is pushed down."""
        options = {**self._options(spark), "fetchsize": BATCH_SIZE}
        row_no = "`row_no`" if self.url.startswith(_BACKTICK_DIALECTS) else '"row_no"'
        bounds_query = f"(SELECT COUNT(*) AS n, MIN({row_no}) AS low, MAX({row_no}) AS high FROM {self.name}) extent"
        n_rows, low, high = (
            spark.read.format("jdbc")
            .load(**options | {"dbtable": bounds_query})
            .first()
        )
        partition_options = {
            "partitionColumn": "row_no",
            "lowerBound": int(low or 0),
            "upperBound": int(high or 0),
        }
        return _decode_transactions(
            spark.read.format("jdbc").load(**options, **partition_options)
        ), int(n_rows)


def _encode(transactions: DataFrame) -> DataFrame:
    cases = " ".join(
        f"WHEN double('{value}') THEN '{marker}'"
        for marker, value in _MARKER_VALUES.items()
    )
    markers = F.concat(
        *(
            F.expr(f"CASE {name} {cases} ELSE '{_NO_MARKER}' END")
            for name in MONEY_COLUMNS
        )
    )
    return transactions.select(
        "row_no",
        *(
            finite_or_null(name).alias(name) if name in MONEY_COLUMNS else name
            for name in TRANSACTION_COLUMNS
        ),
        F.nullif(markers, F.lit(_NO_MARKER * len(MONEY_COLUMNS))).alias(
            _MARKERS_COLUMN
        ),
    )


def _decode_transactions(stored: DataFrame) -> DataFrame:
    cases = " ".join(
        f"WHEN '{marker}' THEN double('{value}')"
        for marker, value in _MARKER_VALUES.items()
    )
    money_exprs = {
        name: f"CASE substring({_MARKERS_COLUMN}, {position}, 1) {cases} ELSE {name} END"
        for position, name in enumerate(MONEY_COLUMNS, 1)
    }
    cast_exprs = (
        f"CAST({money_exprs.get(name, name)} AS {dtype}) AS {name}"
        for name, dtype in TRANSACTION_COLUMNS.items()
    )
    return stored.selectExpr("bigint(row_no) AS row_no", *cast_exprs)
