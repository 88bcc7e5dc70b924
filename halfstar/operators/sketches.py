"""Statistics from mergeable sketches, which use fixed memory and need minimal shuffling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    xxhash64,
    year,
    zeroifnull,
)

from halfstar.functions.numbers import finite_or_null
from halfstar.operators.enrich import with_rating_date
from halfstar.operators.explore import count_by, get_largest_groups
from halfstar.operators.profile import QUARTILES

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
RANK_ERROR = 0.0005
COUNT_ERROR = 0.0001
# One in this many hash counters is selected as a candidate, and its rows are counted exactly.
COUNTERS_PER_CANDIDATE = 32


def estimate_distinct_counts_by_year(ratings: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct user and movie counts per ``period``.

    The periods are each UTC year, ``unknown`` and ``all``. The overall counts come from merging
    the yearly sketches, which avoids a second scan.
    """
    yearly_sketches = (
        with_rating_date(ratings)
        .groupBy(year("rating_date").alias("year"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"),
            hll_sketch_agg("movie_id", HLL_LG_CONFIG_K).alias("movies"),
        )
    )
    periods = array(coalesce(col("year").cast("string"), lit("unknown")), lit("all"))
    total_placeholder = ratings.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("period")
    )
    estimates = [
        zeroifnull(hll_sketch_estimate(hll_union_agg(name))).alias(f"n_{name}")
        for name in ("users", "movies")
    ]
    return (
        yearly_sketches.withColumn("period", explode(periods))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(zeroifnull(F.sum("n")).alias("n"), *estimates)
    )


def estimate_column_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate the three quartiles of each column's ``n`` finite values.

    The rank of each estimate is off by at most ``rank_error * n``.
    """
    sketches = []
    for name in columns:
        value = finite_or_null(col(name).cast("double"))
        estimates = percentile_approx(value, list(QUARTILES), math.ceil(1 / rank_error))
        sketch = struct(count(value).alias("n"), estimates.alias("estimates"))
        sketches.append(sketch.alias(name))
    return (
        df.agg(*sketches)
        .unpivot([], list(columns), "column_name", "sketch")
        .withColumn("quartile", explode(sequence(lit(1), lit(len(QUARTILES)))))
        .select(
            "column_name",
            "quartile",
            "sketch.n",
            get("sketch.estimates", col("quartile") - 1).alias("estimate"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, k: int, count_error: float = COUNT_ERROR
) -> DataFrame:
    """Return the approximate top ``k`` rows by frequency, with their exact counts.

    The first scan hashes rows into a fixed number of counters, and the second counts only the rows
    in the largest counters (Estan and Varghese 2002). These include every row whose relative
    frequency exceeds ``count_error``, since at most ``1 / count_error`` counters can reach it.
    """
    n_candidates = max(math.ceil(1 / count_error), k)
    counter_index = pmod(xxhash64(*df.columns), n_candidates * COUNTERS_PER_CANDIDATE)
    hashed_df = df.withColumn("_counter", counter_index)
    top_counters = (
        count_by(hashed_df, "_counter")
        .orderBy(desc("n"), "_counter")
        .limit(n_candidates)
    )
    candidates_df = hashed_df.join(broadcast(top_counters), "_counter", "left_semi")
    return get_largest_groups(count_by(candidates_df, *df.columns), k)
