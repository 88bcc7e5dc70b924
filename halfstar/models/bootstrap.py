"""RMSE confidence intervals using the Poisson bootstrap (Oza and Russell 2001).

Resampling with replacement includes each row a Poisson(1) number of times. Deriving that weight
from a hash of the row and the resample ID lets a single scan aggregate all resamples, and makes
them deterministic across runs.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    percentile,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.models.leaderboards import FinalModels
from halfstar.operators.enrich import filter_valid_ratings
from halfstar.operators.explore import count_by
from halfstar.operators.skew import repeat_rows
from halfstar.settings import SEED

DEFAULT_RESAMPLES = 500
DEFAULT_CONFIDENCE = 0.95
MAX_POISSON_WEIGHT = 14
ORIGINAL_SAMPLE_ID = 0


def rmse_intervals(
    final_models: FinalModels,
    validation_df: DataFrame,
    resamples: int = DEFAULT_RESAMPLES,
    confidence: float = DEFAULT_CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Compute each method's validation RMSE with a percentile interval, without refitting."""
    # Number exact duplicates so that each one is sampled independently.
    counts_df = count_by(
        filter_valid_ratings(validation_df), "user_id", "movie_id", "rating"
    )
    numbered_df = repeat_rows(counts_df, col("n"), "copy").drop("n")
    squared_errors = {
        f"square_{i}": (col("rating") - final_models.prediction(method)) ** 2
        for i, method in enumerate(final_models.methods)
    }
    is_original = col("resample") == ORIGINAL_SAMPLE_ID
    weight = when(is_original, 1).otherwise(
        _hash_to_poisson(xxhash64("row_hash", "resample"))
    )
    per_resample_df = (
        final_models.grid.look_up(numbered_df)
        .withColumns(
            {"row_hash": xxhash64(lit(seed), *numbered_df.columns), **squared_errors}
        )
        .withColumn(
            "resample", explode(sequence(lit(ORIGINAL_SAMPLE_ID), lit(resamples)))
        )
        .withColumn("weight", weight)
        .groupBy("resample")
        .agg(
            F.sum("weight").alias("n"),
            *(F.sum(col("weight") * col(name)).alias(name) for name in squared_errors),
        )
    )

    def summarize_method(method: str, squared_error_column: str) -> Column:
        rmse = sqrt(try_divide(squared_error_column, "n"))
        tail_probability = (1 - confidence) / 2
        return struct(
            lit(method).alias("method"),
            zeroifnull(F.max(when(is_original, col("n")))).alias("n"),
            F.max(when(is_original, rmse)).alias("rmse"),
            percentile(when(~is_original, rmse), tail_probability).alias("ci_low"),
            percentile(when(~is_original, rmse), 1 - tail_probability).alias("ci_high"),
        )

    summaries = array(*map(summarize_method, final_models.methods, squared_errors))
    return per_resample_df.agg(summaries.alias("methods")).select(inline("methods"))


def _hash_to_poisson(hash_value: Column) -> Column:
    """Map a uniform 64-bit hash to a Poisson(1) sample by counting CDF thresholds it reaches."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(MAX_POISSON_WEIGHT)
    )
    return sum(
        (hash_value >= int(probability * 2**64) - 2**63).cast("int")
        for probability in cdf
    )
