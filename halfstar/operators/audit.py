"""Data quality checks for the inputs and the splits derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from halfstar.functions.numbers import finite_or_null
from halfstar.operators.explore import count_by
from halfstar.operators.lookup import attach
from halfstar.operators.splits import SPLIT_NAMES
from halfstar.session import run_concurrently, union_all
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized

RATING_SCALE = (0.5, 5.0)


def audit_inputs(
    ratings: DataFrame, catalogue: DataFrame, scale: tuple[float, float] = RATING_SCALE
) -> DataFrame:
    """Count data quality issues that would distort splits and models, as ``check_name`` and ``n``.

    The ratings are scanned once and rolled up from distinct rows to user-movie pairs to movies.
    """
    rating = finite_or_null(col("rating"))
    per_pair_df = (
        count_by(ratings, *ratings.columns)
        .groupBy("user_id", "movie_id")
        .agg(
            F.sum("n").alias("n"),
            _count_rows_where(rating.isNull()).alias("no_rating"),
            _count_rows_where(~rating.between(*scale)).alias("off_scale"),
            _count_rows_where(col("rated_secs").isNull()).alias("no_time"),
            F.sum(col("n") - 1).alias("copies"),
            (F.sum("n") - 1).alias("repeated_pairs"),
        )
    )
    issue_counts = [F.sum(name).alias(name) for name in per_pair_df.columns[3:]]
    per_movie_df = per_pair_df.groupBy("movie_id").agg(
        F.sum("n").alias("n"), *issue_counts
    )
    catalogue_ids_df = catalogue.select("movie_id", lit(True).alias("listed"))
    rating_checks_df = per_movie_df.join(catalogue_ids_df, "movie_id", "full").agg(
        *issue_counts,
        _count_rows_where(col("listed").isNull()).alias("unlisted_movie"),
        count_if(col("n").isNull()).alias("never_rated"),
    )

    per_title_df = catalogue.groupBy("title").agg(
        count("*").alias("n"),
        count_if(col("release_year").isNull()).alias("no_year"),
        count_if(coalesce("genres", lit("")) == "").alias("no_genres"),
    )
    catalogue_checks_df = per_title_df.agg(
        F.sum("no_year").alias("no_year"),
        F.sum("no_genres").alias("no_genres"),
        _count_rows_where(col("title").isNotNull() & (col("n") > 1)).alias(
            "shared_title"
        ),
    )
    return union_all(
        checks_df.unpivot([], checks_df.columns, "check_name", "n").fillna(0)
        for checks_df in (rating_checks_df, catalogue_checks_df)
    )


def audit_splits(labelled_df: DataFrame) -> DataFrame:
    """Summarize each ``split`` and check it for cold starts and leakage against its training data.

    ``n_cold`` counts rows whose user or movie is missing from the training data. ``n_seen_pairs``
    counts rows whose user-movie pair appears in it, which makes a model's error optimistic. The
    training data is all other splits for ``validation``, and ``train`` for the rest.
    """
    split = col("split")
    split_bits = {name: 1 << i for i, name in enumerate(SPLIT_NAMES)}
    split_bit = coalesce(
        *(when(split == name, bit) for name, bit in split_bits.items())
    )
    training_mask = when(split == "validation", ~split_bits["validation"]).otherwise(
        split_bits["train"]
    )

    def has_any_bit(mask_col: str, mask: Column | int) -> Column:
        return col(mask_col).bitwiseAND(mask) != 0

    def build_split_masks(key: str, mask_col: str) -> Sized:
        distinct_counts = {
            name: count_if(has_any_bit(mask_col, bit))
            for name, bit in split_bits.items()
        }
        return materialize(
            labelled_df.groupBy(key).agg(bit_or(split_bit).alias(mask_col)),
            **distinct_counts,
        )

    def get_distinct_count(masks: Sized) -> Column:
        return coalesce(
            *(when(split == name, masks.totals[name]) for name in split_bits)
        ).cast("long")

    user_masks, movie_masks = run_concurrently(
        labelled_df.sparkSession,
        lambda: build_split_masks("user_id", "user_splits"),
        lambda: build_split_masks("movie_id", "movie_splits"),
    )
    split_stats = [
        struct(
            lit(name).alias("split"),
            count_if(split == name).alias("n"),
            F.sum(when(split == name, col("rating"))).alias("total"),
        )
        for name in SPLIT_NAMES
    ]
    pair_stats_df = (
        labelled_df.groupBy("user_id", "movie_id")
        .agg(
            bit_or(split_bit).alias("pair_splits"), array(*split_stats).alias("shares")
        )
        .select("user_id", "movie_id", "pair_splits", inline("shares"))
        .filter("n > 0")
    )
    is_warm = has_any_bit("user_splits", training_mask) & has_any_bit(
        "movie_splits", training_mask
    )
    return (
        attach(
            pair_stats_df,
            {"user_id": user_masks, "movie_id": movie_masks},
            like=labelled_df,
        )
        .groupBy("split")
        .agg(
            F.sum("n").alias("n"),
            get_distinct_count(user_masks).alias("n_users"),
            get_distinct_count(movie_masks).alias("n_movies"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
            _count_rows_where(~is_warm).alias("n_cold"),
            _count_rows_where(has_any_bit("pair_splits", training_mask)).alias(
                "n_seen_pairs"
            ),
        )
    )


def _count_rows_where(condition: Column) -> Column:
    """Sum the pre-aggregated row counts ``n`` of the groups that match ``condition``."""
    return F.sum(when(condition, col("n")).otherwise(0))
