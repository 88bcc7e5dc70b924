"""Top-k queries and running totals that avoid sorting a whole table in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, zeroifnull

from halfstar.functions.aggregates import sql_array
from halfstar.operators.lookup import attach
from halfstar.storage.scratch import materialize


def get_top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1 in ``place``. Each task keeps at most ``k`` rows."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def get_top_k_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark also applies the limit before the shuffle, so large groups are truncated on the map side.
    """
    rank = row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add the inclusive running total of an integer ``amount``. ``order_by`` must have no ties.

    Each range partition is summed in its own task, then offset by the preceding partitions' totals.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    ).rows
    partition_totals = dict(
        partitioned_df.groupBy("_range").agg(F.sum(amount)).collect()
    )
    offsets = accumulate(
        (partition_totals.get(i, 0) for i in range(max(partition_totals, default=0))),
        initial=0,
    )
    offset = sql_array(f"{value}L" for value in offsets)[col("_range")]
    local_sum = F.sum(amount).over(Window.partitionBy("_range").orderBy(*order_by))
    return partitioned_df.withColumn(output_col, offset + local_sum).drop("_range")


def with_exclusive_prefix_sums(
    df: DataFrame, key: str, order_by: str, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add the exclusive prefix sum of each amount per ``key``. ``order_by`` must have no ties.

    Rows are range-partitioned evenly, so a hot key spans many tasks. Each task offsets its sums by
    the key's totals from the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(key, order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df).rows
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)

    partition_totals = partitioned_df.groupBy(key, "_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offset_window = preceding_rows.partitionBy(key).orderBy("_range")
    offsets = partition_totals.select(
        key,
        "_range",
        *(F.sum(name).over(offset_window).alias(name) for name in amounts),
    )
    offsets = {
        (key, "_range"): materialize(offsets.dropna("all", subset=list(amounts)))
    }

    local_window = preceding_rows.partitionBy(key, "_range").orderBy(order_by)
    prefix_sums = {
        name: zeroifnull(name) + zeroifnull(F.sum(amount).over(local_window))
        for name, amount in amounts.items()
    }
    return attach(partitioned_df, offsets, null_is_key=True).withColumns(prefix_sums)
