"""Exact quantiles in two passes, by selection between sampled brackets (Floyd and Rivest 1975).

The first pass takes a bounded sample to estimate a bracket that contains each quantile with high
probability. The second counts all values and materializes those within the brackets, and the search
continues on that extract. If the counts show that a quantile lies outside its bracket, the search
falls back to the full table, so sampling never affects the result.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, rand, when

from halfstar.operators.quantiles import (
    BUCKET_AGGREGATES,
    BUCKETS_PER_REFINEMENT,
    Distributions,
    collect_buckets,
    compute_distributions,
)
from halfstar.storage.scratch import materialize

# Below this many values per series, a third pass is faster than materializing the extract.
MIN_BRACKETED = 2_000_000
# The sample size for a series of n values is n ** (2 / 3), capped at this limit.
MAX_SAMPLE = 250_000
# Half-width of a bracket, in standard deviations of the sample quantile.
BRACKET_DEVIATIONS = 4


def compute_bracketed_distributions(
    values_df: DataFrame, probabilities: Sequence[float], n: int
) -> Distributions:
    """Compute distributions optimized for the quantiles at ``probabilities``.

    ``n`` is the approximate total weight of each series.
    """
    if n < MIN_BRACKETED:
        return compute_distributions(values_df)
    brackets = _estimate_quantile_brackets(
        values_df, probabilities, chance=min(n ** (2 / 3), MAX_SAMPLE) / n
    )

    def build_bucket_expr(intervals: Sequence[tuple[float, float]]) -> str:
        terms = (
            f"width_bucket(value, {low!r}D, {high!r}D, {BUCKETS_PER_REFINEMENT})"
            for low, high in intervals
        )
        return " + ".join(terms)

    # Each bracket is split into buckets, and each gap between brackets forms one more bucket.
    cases = "".join(
        f"WHEN series = {s} THEN {build_bucket_expr(intervals)} "
        for s, intervals in brackets.items()
    )
    bucketed_df = values_df.selectExpr(
        "*", f"CASE {cases}WHEN true THEN 0 END AS bucket"
    )
    bracketed_value = when(
        col("bucket") % (BUCKETS_PER_REFINEMENT + 1) > 0, col("value")
    ).alias("inside")
    counts_df = bucketed_df.groupBy("series", "bucket", bracketed_value).agg(
        *map(expr, BUCKET_AGGREGATES)
    )
    counts_df = materialize(counts_df).rows

    aggregates = F.min("low"), F.max("high"), F.sum("n"), F.sum("total")
    buckets = collect_buckets(counts_df.groupBy("series", "bucket").agg(*aggregates))
    extract_df = counts_df.selectExpr("series", "inside AS value", "n AS weight")
    return Distributions(values_df, buckets, extract_df, brackets)


def _estimate_quantile_brackets(
    values_df: DataFrame, probabilities: Sequence[float], chance: float
) -> dict[int, list[tuple]]:
    """Return disjoint ``[low, high)`` intervals for each series, in ascending order."""
    draws = floor(col("weight") * chance + rand(0)).alias("draws")
    sample_pdf = (
        values_df.select("series", "value", draws)
        .where("draws > 0")
        .toArrow()
        .to_pandas()
    )
    brackets = {}
    for series, series_pdf in sample_pdf.groupby("series"):
        sorted_values, intervals = (
            np.sort(np.repeat(series_pdf.value.to_numpy(), series_pdf.draws)),
            [],
        )
        for probability in sorted(probabilities):
            half_width = BRACKET_DEVIATIONS * math.sqrt(
                probability * (1 - probability) * len(sorted_values)
            )
            ranks = [
                int(probability * len(sorted_values) + sign * half_width)
                for sign in (-1, 1)
            ]
            low, high = sorted_values.take(ranks, mode="clip").tolist()
            if intervals and low <= intervals[-1][1]:
                low, _ = intervals.pop()
            intervals.append((low, math.nextafter(high, sys.float_info.max)))
        brackets[int(series)] = intervals
    return brackets
