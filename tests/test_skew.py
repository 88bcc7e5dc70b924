"""Tests for joins and rankings on skewed data, where one hot key holds many of the rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from halfstar.operators.lookup import DEFAULT_BROADCAST_BYTES, attach, broadcast_limit
from halfstar.operators.ranking import with_running_total
from halfstar.operators.skew import SALT, cluster_by, find_hot_keys, repeat_rows
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import compute_stats
from tests.compare import assert_same_rows, explain_plan

N_ROWS = 60_000


@pytest.fixture(autouse=True)
def fixed_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def make_skewed_df(spark, hot_key: str, payload: str = "0") -> DataFrame:
    """Build a single-partition DataFrame in which half of the rows share the hot key."""
    key_expr = f"if(id % 2 = 0, {hot_key}, id % 1001) AS key"
    return spark.range(0, N_ROWS, 1, 1).selectExpr(key_expr, f"{payload} AS payload")


def largest_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("payload", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_skewed_join_balances_partitions_and_preserves_rows(spark, hot_key, payload):
    facts = make_skewed_df(spark, hot_key, payload)
    lookup = spark.range(900).selectExpr("nullif(id, 0) AS key", "string(id) AS name")
    joined = attach(facts, {"key": compute_stats(lookup)}, null_is_key=True)
    assert "SortMergeJoin" in explain_plan(joined)
    assert largest_share(joined.filter("name IS NULL OR name != ''")) < 0.25
    name_by_key = {row.key: row.name for row in lookup.collect()}
    assert_same_rows(
        joined, [(*row, name_by_key.get(row.key)) for row in facts.collect()]
    )


def test_broadcasts_only_tables_within_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    facts = make_skewed_df(spark, "7")
    lookup = spark.range(5000).selectExpr("id AS key", "id AS value")
    small_plan, large_plan = (
        explain_plan(attach(facts, {"key": compute_stats(df)}))
        for df in (lookup.limit(9), lookup)
    )
    assert "BroadcastHashJoin" in small_plan and "SortMergeJoin" not in small_plan
    assert "SortMergeJoin" in large_plan


def test_broadcast_limit_follows_session_config(spark, configure):
    assert broadcast_limit(spark) == DEFAULT_BROADCAST_BYTES
    for setting, expected in {
        "10MB": 10 << 20,
        "2g": 2 << 30,
        "100b": 100,
        "-1": -1,
    }.items():
        configure("spark.sql.autoBroadcastJoinThreshold", setting)
        assert broadcast_limit(spark) == expected


def test_uniform_distribution_has_no_hot_keys(spark):
    assert (
        find_hot_keys(spark.range(N_ROWS).selectExpr("id % 1000 AS key"), ["key"])
        is None
    )


def test_hot_key_threshold_depends_on_task_count(spark):
    # The key has 0.08% of the rows, which would fill 16 of 20,000 tasks.
    df = spark.range(10_000_000).selectExpr("if(id % 1250 = 0, -1, id) AS key", "id")
    assert find_hot_keys(df, ["key"], tasks=100) is None
    salted = (
        find_hot_keys(df, ["key"], tasks=20_000).salt_rows(df).filter(f"{SALT} > 0")
    )
    has_enough_salts = salted.groupBy("key").agg(count_distinct(SALT) > 10 * 16)
    assert_same_rows(has_enough_salts, [(-1, True)])


def test_clustering_splits_only_the_hot_key(spark):
    clustered = cluster_by(make_skewed_df(spark, "7"), "key", N_ROWS)
    partitions_per_key = (
        clustered.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert [row.key for row in partitions_per_key.filter("count > 1").collect()] == [7]
    assert largest_share(clustered) < 0.25


def test_clustering_sorts_only_when_numbering_duplicates(spark):
    assert "Sort" in explain_plan(
        cluster_by(make_skewed_df(spark, "7"), "key", N_ROWS).groupBy("key").count()
    )
    assert "Sort" not in explain_plan(
        cluster_by(make_skewed_df(spark, "7", "id"), "key", N_ROWS)
    )


@pytest.mark.parametrize("payload", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_salting_is_deterministic_across_task_retries(spark, payload):
    df = make_skewed_df(spark, "7", payload).withColumn(
        "x", monotonically_increasing_id() / 1
    )
    retried = df.sortWithinPartitions(desc("x")).withColumn("x", col("x") + 1e-9)
    hot_keys = find_hot_keys(df, ["key"])
    first, second = (
        hot_keys.salt_rows(materialize(attempt).rows) for attempt in (df, retried)
    )
    assert_same_rows(second, first.collect())


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = spark.sql("SELECT * FROM VALUES (0L), (2L), (3000001L) AS t(n)")
    repeated = repeat_rows(counts, col("n"), "copy")
    totals = repeated.groupBy("n").agg(count("*"), F.sum("copy"))
    assert_same_rows(totals, [(n, n, n * (n + 1) // 2) for n in (2, 3_000_001)])
    assert largest_share(repeated) < 0.3


def test_running_totals_continue_across_partitions(spark):
    totals = with_running_total(spark.range(1000), [desc("id")], col("id"), "total")
    assert_same_rows(totals, [(i, sum(range(i, 1000))) for i in range(1000)])
    assert "SinglePartition" not in explain_plan(totals)
