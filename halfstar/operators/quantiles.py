"""Exact quantiles for columns of any cardinality, without sorting.

Values are counted in histogram buckets, and only buckets containing a target rank are refined in
the next pass. Each pass shuffles only bucket counts. A rating scale takes one pass, and ids or
timestamps take about three. ``brackets`` reduces that to two when the quantiles are known up front.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# 32 buckets per power of two on each side of zero, so a double's range bounds the bucket count.
LOG_BUCKET_EXPR = (
    "if(value = 0, 0, int(signum(value)) * ceil((log2(abs(value)) + 1075) * 32))"
)
BUCKETS_PER_REFINEMENT = 4096
BUCKET_AGGREGATES = (
    "min(value) low",
    "max(value) high",
    "sum(weight) n",
    "sum(value * weight) total",
)


class HistogramBucket(NamedTuple):
    """The min, max, count and sum of the values in one histogram bucket."""

    low: float
    high: float
    n: int
    total: float


@dataclass(frozen=True)
class Distributions:
    """Series of values keyed by integer id, each with a coarse histogram in ascending order.

    ``extract`` is a smaller table that contains all the values within each series' ``brackets``.
    """

    values: DataFrame
    buckets: Mapping[int, Sequence[HistogramBucket]]
    extract: DataFrame | None = None
    brackets: Mapping[int, Sequence[tuple[float, float]]] = field(default_factory=dict)

    def count(self, series: int = 0) -> int:
        """Return the number of values in a series."""
        return sum(bucket.n for bucket in self.buckets.get(series, ()))

    def mean(self, series: int = 0) -> float:
        """Return the mean of a non-empty series."""
        return sum(bucket.total for bucket in self.buckets[series]) / self.count(series)

    def value_counts(self, series: int = 0) -> Counter | None:
        """Return the count of each value, or None if any bucket has multiple distinct values."""
        buckets = self.buckets.get(series, ())
        if any(bucket.low != bucket.high for bucket in buckets):
            return None
        return Counter({bucket.low: bucket.n for bucket in buckets})

    def quantiles(self, probabilities: Sequence[float]) -> dict[int, list[float]]:
        """Return linearly interpolated quantiles for every non-empty series."""
        positions = {
            series: [
                1 + probability * (self.count(series) - 1)
                for probability in probabilities
            ]
            for series in self.buckets
        }
        values_by_rank = self.at_ranks(
            (series, round_fn(position))
            for series in positions
            for position in positions[series]
            for round_fn in (math.floor, math.ceil)
        )

        def interpolate(series: int, position: float) -> float:
            lower = values_by_rank[series, math.floor(position)]
            upper = values_by_rank[series, math.ceil(position)]
            return lower + (upper - lower) * (position % 1)

        return {
            series: [interpolate(series, p) for p in positions[series]]
            for series in positions
        }

    def at_ranks(
        self, targets: Iterable[tuple[int, int]]
    ) -> dict[tuple[int, int], float]:
        """Return the value at each ``(series, rank)``, where rank 1 is the smallest value."""
        values_by_rank = {}
        pending = {
            (series, rank): _locate_rank(self.buckets[series], rank)
            for series, rank in targets
        }
        while True:
            for target, (bucket, rank) in list(pending.items()):
                if bucket.low == bucket.high or rank in (1, bucket.n):
                    values_by_rank[target] = bucket.low if rank == 1 else bucket.high
                    del pending[target]
            if not pending:
                return values_by_rank
            sub_buckets = self._zoom(
                {(series, bucket) for (series, _), (bucket, _) in pending.items()}
            )
            pending = {
                target: _locate_rank(sub_buckets[target[0], bucket], rank)
                for target, (bucket, rank) in pending.items()
            }

    def _zoom(
        self, parent_buckets: set[tuple[int, HistogramBucket]]
    ) -> dict[tuple[int, HistogramBucket], list[HistogramBucket]]:
        """Split each of the given buckets into equal-width sub-buckets, in a single pass."""
        sorted_buckets = sorted(parent_buckets)
        predicates = [
            f"series = {series} AND value >= {bucket.low!r}D AND value <= {bucket.high!r}D"
            for series, bucket in sorted_buckets
        ]
        cases = " ".join(
            f"WHEN {predicate} THEN {i}" for i, predicate in enumerate(predicates)
        )
        lows = ", ".join(f"{b.low!r}D" for _, b in sorted_buckets)
        widths = ", ".join(f"{b.high - b.low!r}D" for _, b in sorted_buckets)
        can_use_extract = all(
            any(
                low <= b.low and b.high < high
                for low, high in self.brackets.get(series, ())
            )
            for series, b in sorted_buckets
        )
        filtered_df = (self.extract if can_use_extract else self.values).filter(
            " OR ".join(predicates)
        )
        reindexed_df = filtered_df.selectExpr(
            f"CASE {cases} END AS series", "value", "weight"
        )
        position_expr = f"(value - array({lows})[series]) / array({widths})[series]"
        histograms = _aggregate_buckets(
            reindexed_df, f"floor({position_expr} * {BUCKETS_PER_REFINEMENT})"
        )
        return {sorted_buckets[i]: buckets for i, buckets in histograms.items()}


def compute_distributions(
    values_df: DataFrame, first_buckets: str = LOG_BUCKET_EXPR
) -> Distributions:
    """Build first-pass histograms from rows of integer ``series``, finite ``value`` and ``weight``.

    ``first_buckets`` is a SQL expression for the bucket index. It must be non-decreasing in
    ``value`` and have bounded cardinality. Null values are skipped.
    """
    non_null_df = values_df.filter("value IS NOT NULL")
    return Distributions(non_null_df, _aggregate_buckets(non_null_df, first_buckets))


def compute_column_distribution(
    df: DataFrame, column: str, counts: Counter | None = None
) -> Distributions:
    """Compute one column's distribution as series 0. Passing ``counts`` skips the first pass."""
    values_df = df.selectExpr(
        "0 AS series", f"double({column}) AS value", "1 AS weight"
    )
    if counts is None:
        return compute_distributions(values_df)
    return Distributions(
        values_df,
        {0: [HistogramBucket(x, x, n, x * n) for x, n in sorted(counts.items())]},
    )


def collect_buckets(counts_df: DataFrame) -> dict[int, list[HistogramBucket]]:
    """Collect histograms from rows of series id, bucket index and ``HistogramBucket`` fields."""
    buckets = defaultdict(list)
    for series, _, *bucket_stats in sorted(
        zip(*counts_df.toArrow().to_pydict().values(), strict=True)
    ):
        buckets[series].append(HistogramBucket(*bucket_stats))
    return dict(buckets)


def _aggregate_buckets(
    values_df: DataFrame, bucket_expr: str
) -> dict[int, list[HistogramBucket]]:
    aggregates = map(expr, BUCKET_AGGREGATES)
    return collect_buckets(
        values_df.groupBy("series", expr(bucket_expr)).agg(*aggregates)
    )


def _locate_rank(
    buckets: Sequence[HistogramBucket], rank: int
) -> tuple[HistogramBucket, int]:
    """Return the bucket containing ``rank`` and the relative rank within that bucket."""
    for bucket in buckets:
        if rank <= bucket.n:
            return bucket, rank
        rank -= bucket.n
    raise ValueError("the rank lies beyond the last value")
