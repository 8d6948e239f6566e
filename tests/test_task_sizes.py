"""The number of history rows per task must stay bounded, even with few shuffle partitions."""

import pytest

from riskgrove.functions.steps import week_no
from riskgrove.operators.joins import HotKeys
from riskgrove.operators.profiles import customer_profiles
from riskgrove.plans.modelling.queries import weekly_retraining
from riskgrove.sources.tables import read_history
from tests.tables import make_df

N_ROWS, N_SENDERS = 1_200_000, 3000


@pytest.fixture(scope="module")
def long_history_dir(spark, tmp_path_factory) -> str:
    """Write two weeks of synthetic history in which every sender pays 100 receivers twice per week."""
    data_dir = tmp_path_factory.mktemp("long")
    txns_df = spark.range(N_ROWS).selectExpr(
        "id AS row_no",
        f"IF(id < {N_ROWS // 2}, 1, 169) AS step",
        f"concat('C', id % {N_SENDERS}) AS nameOrig",
        f"concat('M', id DIV {N_SENDERS} % 100) AS nameDest",
        f"double(id % {N_SENDERS}) AS amount",
    )
    make_df(spark, []).unionByName(txns_df, allowMissingColumns=True).write.parquet(
        f"{data_dir}/wallet_txns.parquet"
    )
    return str(data_dir)


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def test_weekly_profiles_limit_rows_per_task(spark, long_history_dir, recorded):
    history_df = read_history(spark, long_history_dir).select("*", week_no())
    with recorded() as metrics:
        rows = customer_profiles(history_df, by=["week_no"]).collect()
    assert metrics.most_rows_shuffled_to_a_task < 300_000
    actual = [
        (row.nameOrig, row.week_no, row.total_amount, row.unique_destinations)
        for row in rows
    ]
    assert sorted(actual) == sorted(
        (f"C{n}", week, 200 * n, 100) for n in range(N_SENDERS) for week in (1, 2)
    )


def test_partition_count_and_hot_keys_depend_on_partition_size(spark):
    keys_df = spark.range(10_000).selectExpr("IF(id % 10 = 0, -1, id) AS key")
    assert HotKeys.find(keys_df, ["key"]) == HotKeys(["key"], {}, 1)
    hot_keys = HotKeys.find(keys_df, ["key"], partition_rows=500)
    assert (hot_keys.partitions_needed, keys_df.filter(hot_keys.condition).count()) == (
        20,
        1000,
    )
    assert HotKeys.find(
        keys_df.filter("key < -1"), ["key"], partition_rows=500
    ) == HotKeys(["key"], {}, 1)


def test_weekly_retraining_limits_rows_per_task(spark, long_history_dir, recorded):
    with recorded() as metrics:
        rows = weekly_retraining(spark, long_history_dir).collect()
    assert metrics.most_rows_shuffled_to_a_task < 300_000
    actual = [
        (row.nameOrig, row.week_no, row.total_transactions, row.n_training_customers)
        for row in rows
    ]
    assert sorted(actual) == sorted(
        (f"C{n}", 2, 200, N_SENDERS) for n in range(N_SENDERS)
    )
