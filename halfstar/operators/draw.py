"""Exact, reproducible holdout sampling, stratified by rating quartile.

Every row has a seeded digest, and each stratum holds out the rows with the smallest digests.
Ranking by digest would shuffle the whole table into four tasks. Instead, each stratum's cutoff
is found by counting, and rows are flagged by comparing against it. Ratings are never sorted.
"""

import math
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, signum, when

from halfstar.functions.hashing import (
    PAIR_HASH_RANGE,
    digest,
    hex_prefix_to_int,
    user_movie_hash,
)
from halfstar.operators.enrich import filter_valid_ratings
from halfstar.operators.quantiles import (
    Distributions,
    compute_column_distribution,
    compute_distributions,
)
from halfstar.operators.ranking import with_running_total
from halfstar.operators.skew import repeat_rows
from halfstar.settings import HOLDOUT_FRACTION, SEED
from halfstar.sources.schemas import RATINGS
from halfstar.storage.scratch import materialize

QUARTILE_SHARES = (0, 0.25, 0.5, 0.75, 1)
MAX_SCALE_STEPS = 32
TICKET_DIGITS = 13
# The sort key cutoff is almost always within LIKELY_CUT / sqrt(row count) of zero. The first pass
# uses fine buckets in that range; a cutoff outside it only costs extra passes.
LIKELY_CUT = 4.0
BUCKETS_AT_LIKELY_CUT = 65_536
MARGIN_DEVIATIONS = 4
# Stored sort keys beyond FINE_TICKETS / sqrt(row count) are quantized to COARSE_STEPS levels.
FINE_TICKETS = 32.0
COARSE_STEPS = 30


class MarginExceededError(Exception):
    """Raised when preassigned rows that were excluded from sampling must be included again."""


@dataclass(frozen=True)
class HoldoutSpec:
    """Parameters of a holdout sample. Samples with different names or seeds are independent."""

    name: str
    seed: int = SEED
    share: float = HOLDOUT_FRACTION

    def __post_init__(self) -> None:
        if not 0 < self.share < 1:
            raise ValueError(
                f"a holdout share must lie between 0 and 1, not {self.share}"
            )

    @property
    def digest(self) -> Column:
        """The seeded row hash that determines the sampling order."""
        return digest(f"{self.seed}:{self.name}", "user_id", "movie_id", "rated_secs")

    @property
    def ticket(self) -> str:
        """The name of the sort key column, a compact proxy for the digest."""
        return f"{self.name}_ticket"

    @property
    def ticket_value(self) -> Column:
        """The sort key: the digest scaled to the unit interval, minus the holdout fraction.

        It is monotonic in the digest, takes four bytes, and is most precise around zero, where the
        cutoff is expected.
        """
        fraction = hex_prefix_to_int(self.digest, TICKET_DIGITS) / 16**TICKET_DIGITS
        return (fraction - self.share).cast("float")

    def quota(self, n: int) -> int:
        """Return the holdout size for ``n`` rows. Floating point would round 7% of 100 up to 8."""
        return math.ceil(n * Fraction(str(self.share)))


@dataclass(frozen=True)
class SamplingPool:
    """Candidate rows with sort keys, plus counts per rating if the ratings have low cardinality."""

    rows: DataFrame
    rating_counts: Counter | None


@dataclass(frozen=True)
class PreassignedCounts:
    """Rating counts of rows outside the pool, whose sort keys are over ``margin`` from zero."""

    kept: Counter = field(default_factory=Counter)
    held: Counter = field(default_factory=Counter)
    margin: float = math.inf


class HoldoutAssignment(NamedTuple):
    """The result of sampling. Additional rows are unlikely to move a cutoff beyond ``margin``."""

    rows: DataFrame
    n_held: int
    margin: float


def build_sampling_pool(
    ratings: DataFrame, *specs: HoldoutSpec, precise: bool = False
) -> SamplingPool:
    """Materialize the valid ratings with a sort key per spec, so digests are computed only once.

    Two full-precision sort keys take as much space as a rating. Unless ``precise`` is set, keys far
    from zero are quantized to a few bits, rounding away from zero. This preserves their order, and
    if a cutoff does fall there, the tie is broken by digest as usual.
    """
    valid_df = filter_valid_ratings(ratings).select(RATINGS.names)
    rating_dist = compute_column_distribution(valid_df, "rating")
    precise_limit = FINE_TICKETS / math.sqrt(rating_dist.count() or 1)
    encoded_cols = {}
    decoded_cols = {}
    for name in [] if precise else [draw.ticket for draw in specs]:
        sort_key, step_name = col(name), f"{name}_step"
        encoded_cols[name] = when(F.abs(sort_key) < precise_limit, sort_key)
        encoded_cols[step_name] = (
            signum(sort_key) * (F.abs(sort_key) * float(COARSE_STEPS) + 1)
        ).cast("byte")
        decoded_cols[name] = coalesce(
            sort_key, (col(step_name) / COARSE_STEPS).cast("float")
        )
    keyed_df = valid_df.withColumns({draw.ticket: draw.ticket_value for draw in specs})
    materialized_df = materialize(keyed_df.withColumns(encoded_cols)).rows.withColumns(
        decoded_cols
    )
    counts = rating_dist.value_counts()
    is_low_cardinality = counts is not None and len(counts) <= MAX_SCALE_STEPS
    return SamplingPool(
        materialized_df.select(keyed_df.columns), counts if is_low_cardinality else None
    )


def assign_holdout(
    pool: SamplingPool,
    draw: HoldoutSpec,
    preassigned: PreassignedCounts = PreassignedCounts(),
) -> HoldoutAssignment:
    """Add ``stratum`` and ``held`` to the pool, as if sampled along with ``preassigned`` rows."""
    counts = pool.rating_counts
    preassigned_counts = preassigned.kept + preassigned.held
    if preassigned_counts and counts is None:
        raise MarginExceededError("the ratings take too many values")
    rating_dist = compute_column_distribution(
        pool.rows,
        "rating",
        counts + preassigned_counts if preassigned_counts else counts,
    )
    if not rating_dist.count():
        return HoldoutAssignment(
            pool.rows.selectExpr("*", "0 AS stratum", "false AS held"), 0, math.inf
        )
    # Strata are the right-closed intervals between the distinct quartiles.
    inner_breaks = sorted(set(rating_dist.quantiles(QUARTILE_SHARES)[0]))[1:-1]
    stratum_expr = (
        " + ".join(f"int(rating > {value!r}D)" for value in inner_breaks) or "0"
    )
    stratified_df = pool.rows.selectExpr("*", f"{stratum_expr} AS stratum")

    half_width = LIKELY_CUT / math.sqrt(rating_dist.count())
    sort_key_dist = compute_distributions(
        stratified_df.selectExpr(
            "stratum AS series", f"double({draw.ticket}) AS value", "1 AS weight"
        ),
        first_buckets=f"width_bucket(value, {-half_width!r}D, {half_width!r}D, {BUCKETS_AT_LIKELY_CUT})",
    )
    sizes = Counter(
        {s: sort_key_dist.count(s) for s in sort_key_dist.buckets}
    ) + _strata(preassigned_counts, inner_breaks)
    quotas = {
        s: draw.quota(n) - _strata(preassigned.held, inner_breaks)[s]
        for s, n in sizes.items()
    }
    cutoff_bounds = _edges(sort_key_dist, quotas)
    offset = max(
        max(last_held, -first_kept, 0)
        for last_held, first_kept in cutoff_bounds.values()
    )
    if offset > preassigned.margin:
        raise MarginExceededError(
            "a cut-off has reached rows that were taken as decided"
        )

    cutoffs = (
        f"double('{cutoff_bounds.get(s, [0])[0]!r}')"
        for s in range(len(inner_breaks) + 1)
    )
    flagged_df = stratified_df.selectExpr(
        "*", f"{draw.ticket} <= array({', '.join(cutoffs)})[stratum] AS held"
    )
    for s, (last_held, first_kept) in cutoff_bounds.items():
        if last_held == first_kept:
            flagged_df = _break_cutoff_tie(flagged_df, draw, s, last_held, quotas[s])
    stddev = math.sqrt(draw.share * (1 - draw.share) / min(sizes.values()))
    margin = math.inf if counts is None else offset + MARGIN_DEVIATIONS * stddev
    return HoldoutAssignment(flagged_df, sum(quotas.values()), margin)


def stratified_holdout(ratings: DataFrame, draw: HoldoutSpec) -> DataFrame:
    """Return the valid ratings with their quartile ``stratum`` and the ``held`` holdout flag."""
    return assign_holdout(build_sampling_pool(ratings, draw), draw).rows.drop(
        draw.ticket
    )


def hash_holdout(
    ratings: DataFrame, seed: int = SEED, share: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Flag each user-movie pair as ``held`` with probability ``share``, in a single scan.

    The holdout size is approximate, but a pair's assignment is stable as ratings are added.
    """
    return filter_valid_ratings(ratings).withColumn(
        "held", user_movie_hash(f"{seed}:pair") < share * PAIR_HASH_RANGE
    )


def _strata(counts: Counter, inner_breaks: list[float]) -> Counter:
    sizes = Counter()
    for rating, n in counts.items():
        sizes[bisect_left(inner_breaks, rating)] += n
    return sizes


def _edges(
    sort_key_dist: Distributions, quotas: dict[int, int]
) -> dict[int, tuple[float, float]]:
    """Return each stratum's last sort key within quota and first beyond it (infinite if absent)."""
    if not all(0 <= quota <= sort_key_dist.count(s) for s, quota in quotas.items()):
        raise MarginExceededError("a quota can't be met by the undecided rows")
    ranks = ((s, rank) for s, quota in quotas.items() for rank in (quota, quota + 1))
    values_by_rank = sort_key_dist.at_ranks(
        (s, rank) for s, rank in ranks if 0 < rank <= sort_key_dist.count(s)
    )
    return {
        s: (
            values_by_rank.get((s, quota), -math.inf),
            values_by_rank.get((s, quota + 1), math.inf),
        )
        for s, quota in quotas.items()
    }


def _break_cutoff_tie(
    flagged_df: DataFrame, draw: HoldoutSpec, stratum: int, cutoff: float, quota: int
) -> DataFrame:
    """Recompute ``held`` for the rows whose sort key equals the stratum's cutoff.

    Ties are broken by full digest, then by rating. Exact duplicates are collapsed for the sort and
    then expanded with sequence numbers, so any number of duplicates is distributed across tasks.
    """
    in_stratum = col("stratum") == stratum
    sort_key = col(draw.ticket)
    is_tied = in_stratum & (sort_key == cutoff)
    remaining_quota = (
        quota - flagged_df.filter(in_stratum & (sort_key < cutoff)).count()
    )
    distinct_df = (
        flagged_df.filter(is_tied)
        .groupBy(flagged_df.columns)
        .agg(count("*").alias("n"))
    )
    ranked_df = with_running_total(
        distinct_df, [draw.digest, "rating"], col("n"), "last"
    )
    resolved_df = repeat_rows(ranked_df, col("n"), "copy").withColumn(
        "held", col("last") - col("n") + col("copy") <= remaining_quota
    )
    return flagged_df.filter(~is_tied).unionByName(
        materialize(resolved_df.select(flagged_df.columns)).rows
    )
