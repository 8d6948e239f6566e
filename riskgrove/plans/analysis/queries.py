"""Persist tables for use after the job ends, and query them with SQL."""

from pyspark.sql import DataFrame, SparkSession

from riskgrove.functions.numbers import finite_sql
from riskgrove.plans.scoring.queries import scored_customers
from riskgrove.sources.store import Store
from riskgrove.sources.tables import attach_tables, read_history, replace_tables

RESULT_TABLE = "answer"

# Pre-aggregate by sender and receiver to reduce skew from high-volume accounts and avoid distinct counts.
ALERT_RECEIVERS_SQL = f"""
WITH flows AS (
    SELECT nameOrig, nameDest, sum({finite_sql("amount", otherwise="0")}) AS amount
    FROM transactions
    WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL
    GROUP BY nameOrig, nameDest
), alerts AS (
    SELECT nameOrig, is_anomaly FROM full_results WHERE is_anomaly = 1
), receivers AS (
    SELECT nameDest, count(*) AS n_senders, count(is_anomaly) AS n_alerted_senders,
           sum(amount) FILTER (WHERE is_anomaly = 1) AS alerted_amount
    FROM flows LEFT JOIN alerts USING (nameOrig)
    GROUP BY nameDest
)
SELECT receivers.*, risk_level AS receiver_level
FROM receivers LEFT JOIN full_results ON nameDest = nameOrig
WHERE n_alerted_senders > 0
"""


def stored_tables_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = ALERT_RECEIVERS_SQL,
) -> DataFrame:
    """Write ``transactions`` and ``full_results``, query them in a new session, and save the result as ``answer``.

    The new session is given only the store's path. The default query lists accounts that receive money from alerted
    customers, with their sender count, alerted sender count, amount from alerted senders, and own risk level.
    """
    store = Store.at(spark, output_dir, "tables")
    history = read_history(spark, data_dir)
    graded = scored_customers(spark, data_dir)
    replace_tables(store, {"transactions": history, "full_results": graded})

    reopened_store = Store(spark.newSession(), store.root)
    attach_tables(reopened_store)
    reopened_store.replace(RESULT_TABLE, reopened_store.spark.sql(statement))
    return store.latest().read(RESULT_TABLE)
