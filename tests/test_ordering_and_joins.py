"""Compare ranks, running totals and salted joins with their built-in Spark equivalents."""

import pytest
from pyspark.sql import functions as F

from riskgrove.operators.joins import (
    HotKeys,
    fits_broadcast,
    lookup_join,
    materialize_if_small,
    filter_by_keys,
    repeated_join,
)
from riskgrove.operators.ordering import (
    first_rows,
    first_rows_by_size,
    with_rank,
    with_running_totals,
)
from riskgrove.session import broadcast_limit
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(2000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5) AS kind", "pmod(hash(id), 100) AS amount"
    )


def test_rank_across_partitions_matches_row_number(rows, as_if_large):
    expected = rows.selectExpr("*", "row_number() OVER (ORDER BY amount DESC, id)")
    assert_same_rows(with_rank(rows, [F.desc("amount"), "id"], "place"), expected)


def test_running_totals_reset_per_group(rows, as_if_large):
    window = "OVER (PARTITION BY kind ORDER BY id DESC)"
    totals = with_running_totals(
        rows, [F.desc("id")], {"n": "1", "total": "amount"}, by=["kind"]
    )
    assert_same_rows(
        totals, rows.selectExpr("*", f"count(*) {window}", f"sum(amount) {window}")
    )


@pytest.mark.parametrize("n", [None, -1, 0, 1, 934, 935, 1500, 5000])
def test_first_rows_by_two_columns(rows, n):
    sorted_rows = sorted(rows.collect(), key=lambda row: (row.kind, row.id))
    assert_same_rows(
        first_rows(rows, n, ["kind", "id"]),
        sorted_rows if n is None else sorted_rows[: max(n, 0)],
    )


def test_first_rows_by_size_handles_multiple_limits(rows):
    extracts = first_rows_by_size(rows, [None, -2, 1, 700, 700, 5000], ["id"])
    assert {n: extract.count() for n, extract in extracts.items()} == {
        None: 2000,
        -2: 0,
        1: 1,
        700: 700,
        5000: 2000,
    }


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows share one join key."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "id", "IF(id % 3 = 0, 7, nullif(id, 1)) AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 30_000, 7).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, as_if_large, how):
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], "id", how), facts.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(facts, lookup, as_if_large):
    joined = lookup_join(facts, lookup, ["key"], "id", "left")
    partition_sizes = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.max("value"))
        .collect()
    )
    assert max(row.n for row in partition_sizes) < 1.2 * 30_000 / 8


def test_repeated_join_releases_its_cache(spark, facts, lookup):
    n_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    with repeated_join(facts, ["key"], "id") as join:
        assert_same_rows(join(lookup), facts.join(lookup, "key"))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached_before


def test_only_small_tables_fit_broadcast(spark, lookup):
    large_df = spark.range(10**12).selectExpr("id AS key")
    assert fits_broadcast(lookup) and not fits_broadcast(large_df)


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_filter_by_keys_matches_semi_join_with_and_without_broadcast(
    facts, lookup, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    assert_same_rows(
        filter_by_keys(facts, lookup, ["key"]), facts.join(lookup, "key", "left_semi")
    )


def test_optional_key_filter_applies_only_to_much_larger_table(spark, as_if_large):
    df = spark.range(1000)
    assert filter_by_keys(df, spark.range(500), ["id"], if_cheaper=True) is df
    assert filter_by_keys(df, spark.range(5), ["id"], if_cheaper=True).count() == 5


def test_hot_keys_are_detected_by_sampling(spark):
    hot_keys = HotKeys.find(
        spark.range(20_000_000).selectExpr("IF(id % 3 = 0, 7, id) AS key"), ["key"]
    )
    assert spark.range(100).toDF("key").filter(hot_keys.condition).collect() == [(7,)]
    assert list(hot_keys.salts.values()) == [pytest.approx(64 * 8 / 3, rel=0.02)]


def test_filtered_lookup_fits_broadcast_after_materialization(spark):
    filtered_df = spark.range(5_000_000).filter("id % 1000 = 0")
    assert not fits_broadcast(filtered_df) and fits_broadcast(
        materialize_if_small(filtered_df)
    )
    large_df = spark.range(10**12)
    assert materialize_if_small(large_df) is large_df


@pytest.mark.parametrize(
    "setting, n_bytes", [("-1", -1), ("100", 100), ("2k", 2048), ("10MB", 10 << 20)]
)
def test_broadcast_limit_parses_size_units(spark, configure, setting, n_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert broadcast_limit(spark) == n_bytes
