"""Equal-width histograms as DataFrames."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit

from halfstar.session import create_small_dataframe
from halfstar.storage.scratch import materialize

# Values within this distance of a bin edge, in bin widths, are treated as lying on the edge.
EDGE_TOLERANCE = 1e-8


def compute_histogram(
    df: DataFrame, value: Column, bins: int, count_name: str = "n"
) -> DataFrame:
    """Bin rows by ``value``, returning ``bin``, ``centre`` and the count, including empty bins.

    The width is the range divided by ``bins - 1``. Bins are centred on multiples of the width and
    right-closed; the first also includes its left edge. Constant input produces a single bin.
    """
    if bins < 2:
        raise ValueError("a histogram needs at least two bins")
    spark = df.sparkSession
    value_counts = (
        df.select(value.alias("x")).filter(col("x").isNotNull()).groupBy("x").count()
    )
    materialized = materialize(
        value_counts, low=F.min("x"), high=F.max("x"), n=F.sum("count")
    )
    low, high, n = (materialized.totals[name] for name in ("low", "high", "n"))
    if low == high:
        schema = f"bin int, centre double, {count_name} long"
        return create_small_dataframe(spark, [(0, low, n)] if n else [], schema)

    width = (high - low) / (bins - 1)
    first_bin = math.floor(low / width + 0.5 + EDGE_TOLERANCE)
    last_bin = math.ceil(high / width - 0.5 - EDGE_TOLERANCE)
    bin_index = greatest(ceil(col("x") / width - 0.5 - EDGE_TOLERANCE), lit(first_bin))
    all_bins_df = spark.range(first_bin, last_bin + 1, numPartitions=1).withColumn(
        "count", lit(0)
    )
    return (
        materialized.rows.select(bin_index.alias("id"), "count")
        .unionByName(all_bins_df)
        .groupBy(col("id").cast("int").alias("bin"))
        .agg(F.sum("count").alias(count_name))
        .select("bin", (col("bin") * width).alias("centre"), count_name)
    )
