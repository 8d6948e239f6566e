"""Data quality checks on loaded transactions, run before feature engineering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrove.functions.numbers import share
from riskgrove.schema import CUSTOMER, TEXT_COLUMNS, TRANSACTION_COLUMNS
from riskgrove.workspace import local_table


def load_metric_aggregates() -> list[Column]:
    """Return aggregates that count the rows, fraudulent rows and distinct senders of a load."""
    return [
        F.count("*").alias("n_rows"),
        F.expr("count_if(isFraud = 1) AS n_fraud"),
        F.count_distinct(CUSTOMER).alias("n_customers"),
    ]


def summarize_load(transactions: DataFrame) -> DataFrame:
    """Return one row with the counts, fraud rate and column names of a load."""
    return transactions.agg(*load_metric_aggregates()).select(
        "n_rows",
        "n_fraud",
        share("n_fraud", "n_rows").alias("fraud_rate"),
        "n_customers",
        F.lit(",".join(transactions.columns)).alias("column_names"),
    )


def profile_columns(transactions: DataFrame) -> DataFrame:
    """Compute null, NaN, infinite, negative and exact distinct counts for each transaction column in one scan."""
    stack_args = ", ".join(
        (
            f"{index}, {name}, double(NULL)"
            if name in TEXT_COLUMNS
            else f"{index}, string(NULL), double({name})"
        )
        for index, name in enumerate(TRANSACTION_COLUMNS)
    )
    unpivoted = transactions.selectExpr(
        f"stack({len(TRANSACTION_COLUMNS)}, {stack_args}) AS (place, text, number)"
    )
    counts = (
        unpivoted.groupBy("place", "text", "number")
        .agg(F.count("*").alias("n"))
        .groupBy("place")
        .agg(
            F.expr("sum(n) FILTER (WHERE text IS NULL AND number IS NULL) AS n_null"),
            F.expr("sum(n) FILTER (WHERE isnan(number)) AS n_nan"),
            F.expr("sum(n) FILTER (WHERE abs(number) = double('inf')) AS n_infinite"),
            F.expr(
                "sum(n) FILTER (WHERE number < 0 AND number > double('-inf')) AS n_negative"
            ),
            F.expr(
                "count_if(text IS NOT NULL OR abs(number) < double('inf')) AS n_distinct"
            ),
        )
    )
    column_names = local_table(
        transactions.sparkSession,
        enumerate(TRANSACTION_COLUMNS),
        "place int, column_name string",
    )
    # Broadcast the counts, which have one row per column. The left join yields zero counts for an empty table.
    return (
        column_names.join(F.broadcast(counts), "place", "left").drop("place").fillna(0)
    )


def find_duplicates(transactions: DataFrame) -> DataFrame:
    """Return one row per group of duplicate transactions, which differ only in ``row_no``."""
    return (
        transactions.groupBy(*TRANSACTION_COLUMNS)
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            F.count("*").alias("n_copies"),
        )
        .filter("n_copies > 1")
        .select("first_row_no", "last_row_no", "n_copies", "step", CUSTOMER, "amount")
    )
