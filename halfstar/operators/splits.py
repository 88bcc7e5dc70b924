"""Holdout splits without cold-start rows: every evaluated user and movie appears in training."""

import math
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, stack

from halfstar.functions.aggregates import sql_array
from halfstar.operators.bitmaps import with_membership_flag
from halfstar.operators.bloom import BloomFilter
from halfstar.operators.draw import (
    PreassignedCounts,
    HoldoutSpec,
    SamplingPool,
    assign_holdout,
    build_sampling_pool,
)
from halfstar.operators.lookup import attach
from halfstar.session import union_all
from halfstar.settings import HOLDOUT_FRACTION, SEED
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized

# Holdout names for the validation set and the test set, respectively.
OUTER, INNER = "outer", "inner"
SPLIT_NAMES = ("train", "test", "dropped", "validation")
# Below this many holdout rows, building a Bloom filter costs more than it saves in shuffle time.
MIN_HELD_TO_FILTER = 250_000
IS_WARM = "cold_user[0] IS NOT TRUE AND cold_movie[1] IS NOT TRUE"


@dataclass(frozen=True)
class HoldoutSplit:
    """The result of one holdout split.

    Holdout rows are ``warm`` if both their user and movie appear in ``kept``, otherwise ``cold``.
    ``rest`` is the union of ``kept`` and ``cold``, ready to be sampled again. See
    ``HoldoutAssignment`` for ``margin``.
    """

    kept: DataFrame
    warm: DataFrame
    cold: DataFrame
    rest: SamplingPool
    margin: float


@dataclass(frozen=True)
class FinalizedSplitStats:
    """Summary of the rows whose split is final, used in their place when splitting other rows.

    Holds the count of each rating value per split, a ``margin`` around zero that contains none of
    the sampling keys that decided their split, and the ``build_id_bitmaps`` of the ``train`` rows.
    """

    train: Counter = field(default_factory=Counter)
    test: Counter = field(default_factory=Counter)
    validation: Counter = field(default_factory=Counter)
    margin: float = math.inf
    ids: Sized | None = None


@dataclass(frozen=True)
class Splits:
    """Ratings split for tuning (``train`` and ``test``) and final evaluation (``validation``).

    ``dropped`` rows were sampled for the test set but can't be scored from ``train``. They are
    included in ``development``, which is everything outside ``validation``. See
    ``HoldoutAssignment`` for ``margin``.
    """

    train: DataFrame
    test: DataFrame
    dropped: DataFrame
    validation: DataFrame
    development: DataFrame
    margin: float = math.inf

    @classmethod
    def from_labelled(cls, rows: DataFrame) -> "Splits":
        """Build the splits from a DataFrame with a ``split`` column."""
        split_dfs = {
            name: rows.filter(col("split") == name).drop("split")
            for name in SPLIT_NAMES
        }
        return cls(
            **split_dfs,
            development=rows.filter(col("split") != "validation").drop("split"),
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the four disjoint splits that together cover all rows, keyed by name."""
        return {name: getattr(self, name) for name in SPLIT_NAMES}

    def labelled(self) -> DataFrame:
        """Return all rows in one DataFrame with a ``split`` column."""
        named_splits = self.by_name().items()
        return union_all(df.withColumn("split", lit(name)) for name, df in named_splits)


def split_ratings(
    ratings: DataFrame,
    seed: int = SEED,
    share: float = HOLDOUT_FRACTION,
    finalized_stats: FinalizedSplitStats = FinalizedSplitStats(),
    keep_tickets: bool = False,
) -> Splits:
    """Sample the validation set from the valid ratings, then the test set from the remainder.

    Ratings are assigned as if the rows summarized by ``finalized_stats`` were part of the input.
    ``keep_tickets`` retains the sampling key column (``HoldoutSpec.ticket``) of both holdouts.
    """
    outer_spec = HoldoutSpec(OUTER, seed, share)
    inner_spec = HoldoutSpec(INNER, seed, share)
    pool = build_sampling_pool(ratings, outer_spec, inner_spec, precise=keep_tickets)
    preassigned = PreassignedCounts(
        finalized_stats.train + finalized_stats.test,
        finalized_stats.validation,
        finalized_stats.margin,
    )
    outer_split = _split_pool(
        pool, outer_spec, preassigned, finalized_stats.ids, keep_tickets
    )
    preassigned = PreassignedCounts(
        finalized_stats.train, finalized_stats.test, finalized_stats.margin
    )
    inner_split = _split_pool(
        outer_split.rest, inner_spec, preassigned, finalized_stats.ids, keep_tickets
    )
    return Splits(
        train=inner_split.kept,
        test=inner_split.warm,
        dropped=inner_split.cold,
        validation=outer_split.warm.select(inner_split.kept.columns),
        development=outer_split.rest.rows.select(inner_split.kept.columns),
        margin=max(outer_split.margin, inner_split.margin),
    )


def split_holdout(ratings: DataFrame, draw: HoldoutSpec) -> HoldoutSplit:
    """Sample one holdout from the valid ratings and classify its rows as warm or cold."""
    return _split_pool(
        build_sampling_pool(ratings, draw), draw, PreassignedCounts(), warm_ids=None
    )


def _split_pool(
    pool: SamplingPool,
    draw: HoldoutSpec,
    preassigned: PreassignedCounts,
    warm_ids: Sized | None,
    keep_sampling_key: bool = False,
) -> HoldoutSplit:
    """Split the pool, joining only the holdout rows against the small set of cold-start ids."""
    assigned_df, n_holdout, margin = assign_holdout(pool, draw, preassigned)
    columns = [
        name for name in pool.rows.columns if keep_sampling_key or name != draw.ticket
    ]
    cold_ids = _find_cold_ids(assigned_df, n_holdout, warm_ids)

    def build_cold_lookup(entity: str) -> Sized:
        return cold_ids.derive(cold_ids.rows.toDF(f"{entity}_id", f"cold_{entity}"))

    flagged_df = attach(
        assigned_df.filter("held").select(columns),
        {"user_id": build_cold_lookup("user"), "movie_id": build_cold_lookup("movie")},
    )
    rating_values = list(pool.rating_counts or ())
    warm_counts_expr = sql_array(
        f"count_if(rating = {value!r}D AND {IS_WARM})" for value in rating_values
    )
    holdout = materialize(flagged_df, warm_per_rating=warm_counts_expr)
    train_df = assigned_df.filter("NOT held").select(columns)
    warm_df = holdout.rows.filter(IS_WARM).select(columns)
    cold_df = holdout.rows.filter(f"NOT ({IS_WARM})").select(columns)
    warm_counts = Counter(
        dict(zip(rating_values, holdout.totals["warm_per_rating"], strict=True))
    )
    remaining_counts = pool.rating_counts and pool.rating_counts - warm_counts
    return HoldoutSplit(
        train_df,
        warm_df,
        cold_df,
        SamplingPool(train_df.unionByName(cold_df), remaining_counts),
        margin,
    )


def _find_cold_ids(
    assigned_df: DataFrame, n_holdout: int, warm_ids: Sized | None
) -> Sized:
    """Return one row per ``id`` that is ``cold`` as a user or a movie, for use in both joins.

    Cold ids are a subset of the holdout ids, so a Bloom filter removes most others before the
    shuffle. Ids are packed into 64-bit words, as in ``build_id_bitmaps``, which greatly reduces the
    number of groups when ids are dense.
    """
    stacked_ids = stack(lit(2), lit(True), "user_id", lit(False), "movie_id").alias(
        "is_user", "id"
    )
    id_occurrences = assigned_df.select(stacked_ids, "held")
    holdout_ids = id_occurrences.filter("held").drop("held")
    if n_holdout >= MIN_HELD_TO_FILTER:
        id_occurrences = BloomFilter.of(holdout_ids, n_holdout).possible(
            id_occurrences, "is_user", "id"
        )
    if warm_ids is not None:
        known_warm_ids = with_membership_flag(
            holdout_ids, warm_ids, col("is_user"), "id", "known"
        ).filter("known")
        id_occurrences = id_occurrences.union(
            known_warm_ids.select("is_user", "id", lit(False))
        )

    def build_cold_mask(entity_filter: str) -> Column:
        holdout_bits, train_bits = (
            f"bit_or(if({entity_filter} AND {split_filter}, bit, 0L))"
            for split_filter in ("held", "NOT held")
        )
        return expr(f"{holdout_bits} & ~{train_bits}")

    bitmap_words = (
        id_occurrences.selectExpr(
            "*", "bigint(id) >> 6 AS word", "shiftleft(1L, int(id & 63)) AS bit"
        )
        .groupBy("word")
        .agg(
            build_cold_mask("is_user").alias("users"),
            build_cold_mask("NOT is_user").alias("movies"),
        )
        .filter("(users | movies) != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
    )
    cold_flags = sql_array(
        f"getbit({mask_column}, place) = 1" for mask_column in ("users", "movies")
    ).alias("cold")
    unpacked_ids = bitmap_words.select(
        expr("shiftleft(word, 6) | place AS id"), cold_flags
    )
    return materialize(unpacked_ids.filter("cold[0] OR cold[1]"))
