"""Aggregations for exploratory analysis of ratings.

``catalogue`` always has one row per movie: ``movie_id``, ``title``, ``genres``, ``release_year``.
Where possible, ratings are aggregated by movie before being joined to the catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    log10,
    stddev_samp,
    struct,
    trunc,
)

from halfstar.functions.numbers import finite_or_null, floor_to_power
from halfstar.operators.bitmaps import count_ids, build_id_bitmaps
from halfstar.operators.enrich import (
    filter_valid_ratings,
    with_movie_details,
    with_rating_date,
)
from halfstar.operators.histogram import compute_histogram
from halfstar.operators.profile import summarize_columns
from halfstar.operators.ranking import with_running_total, get_top_k
from halfstar.operators.smoothing import fit_loess
from halfstar.storage.scratch import materialize

PREVIEW_ROWS = 5
ACTIVITY_BINS = 30
TOP_TITLE_DAYS = 10
TOP_GENRES = 5
MIN_TREND_YEARS = 10


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count ``n`` of each group."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def get_largest_groups(counts_df: DataFrame, k: int | None = None) -> DataFrame:
    """Return the top ``k`` groups by ``n`` (all if ``k`` is None), with their rank in ``place``.

    Ties are broken by the grouping keys, nulls last.
    """
    order_by = [
        desc("n"),
        *(asc_nulls_last(name) for name in counts_df.columns if name != "n"),
    ]
    if k is None:
        return with_running_total(counts_df, order_by, lit(1), "place").select(
            "place", *counts_df.columns
        )
    return get_top_k(counts_df, order_by, k)


def compute_global_mean(ratings: DataFrame) -> DataFrame:
    """Return the count ``n`` and the ``mean_rating`` of the valid ratings."""
    return filter_valid_ratings(ratings).agg(
        count("*").alias("n"), avg("rating").alias("mean_rating")
    )


def compute_distinct_counts(ratings: DataFrame) -> DataFrame:
    """Return exact counts of rows, distinct users and distinct movies."""
    return count_ids(build_id_bitmaps(ratings))


def summarize_rating_columns(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Summarize the rating and movie columns, weighting each movie by its rating count."""
    movie_counts = (
        count_by(ratings, "movie_id")
        .join(catalogue, "movie_id", "left")
        .drop("movie_id")
    )
    return summarize_columns(ratings, materialize(movie_counts).rows)


def preview(
    ratings: DataFrame, catalogue: DataFrame, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` ratings, ordered by all columns, with their movie details."""
    head_df = ratings.orderBy(*map(asc_nulls_last, ratings.columns)).limit(n)
    materialized_df = materialize(head_df).rows
    return with_movie_details(
        materialized_df, catalogue.join(materialized_df, "movie_id", "left_semi")
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Count rows per rating value, grouping all invalid ratings under null."""
    return count_by(
        ratings.select(finite_or_null(col("rating")).alias("rating")), "rating"
    )


def activity_histogram(
    ratings: DataFrame, key: str, count_name: str, bins: int = ACTIVITY_BINS
) -> DataFrame:
    """Compute a histogram of the base-10 logarithm of the rating count per ``key``."""
    return compute_histogram(count_by(ratings, key), log10("n"), bins, count_name)


def select_title_days(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the ``rating_date`` and ``title`` of every rating."""
    dated_df = with_rating_date(ratings).select("movie_id", "rating_date")
    return with_movie_details(dated_df, catalogue.select("movie_id", "title")).drop(
        "movie_id"
    )


def title_day_counts(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count ratings per date and title. Movies that share a title are counted together."""
    daily_counts = count_by(with_rating_date(ratings), "movie_id", "rating_date")
    joined_df = daily_counts.join(
        catalogue.select("movie_id", "title"), "movie_id", "left"
    )
    return joined_df.groupBy("rating_date", "title").agg(F.sum("n").alias("n"))


def top_title_days(
    ratings: DataFrame, catalogue: DataFrame, k: int = TOP_TITLE_DAYS
) -> DataFrame:
    """Return the ``k`` (date, title) pairs with the most ratings."""
    return get_largest_groups(title_day_counts(ratings, catalogue), k)


def top_genres(
    ratings: DataFrame, catalogue: DataFrame, k: int | None = TOP_GENRES
) -> DataFrame:
    """Return the genre combinations with the most ratings, treating each as an opaque string."""
    movie_counts = count_by(ratings, "movie_id").join(catalogue, "movie_id", "left")
    return get_largest_groups(
        movie_counts.groupBy("genres").agg(F.sum("n").alias("n")), k
    )


def mean_rating_by(
    ratings: DataFrame, catalogue: DataFrame, *attributes: str
) -> DataFrame:
    """Return the count and mean of the valid ratings, grouped by the given movie attributes."""
    movie_totals = _totals(filter_valid_ratings(ratings), "movie_id").join(
        catalogue, "movie_id", "left"
    )
    return movie_totals.groupBy(*attributes).agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )


def year_trend(yearly_means: DataFrame) -> DataFrame:
    """Fit a LOESS trend of mean rating by release year, with its standard error."""
    trend = fit_loess(yearly_means, "release_year", "mean_rating", standard_error=True)
    return trend.withColumnRenamed("at", "at_year")


def compute_year_trend_by_genres(
    ratings: DataFrame, catalogue: DataFrame, min_years: int = MIN_TREND_YEARS
) -> DataFrame:
    """Fit a LOESS trend for each genre combination with at least ``min_years`` release years."""
    yearly_means = mean_rating_by(ratings, catalogue, "genres", "release_year")
    trends = fit_loess(
        yearly_means, "release_year", "mean_rating", by=["genres"], min_points=min_years
    )
    return trends.withColumnRenamed("at", "at_year")


def find_peak_day_per_movie(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the date with the most ratings for each movie, taking the earliest on a tie."""
    daily_counts = count_by(_filter_dated_ratings(ratings), "movie_id", "rating_date")
    peaks = daily_counts.groupBy("movie_id").agg(
        F.min(struct(-col("n"), "rating_date")).rating_date.alias("rating_date"),
        F.max("n").alias("n"),
        F.sum("n").alias("n_total"),
    )
    return peaks.join(catalogue, "movie_id", "left").select(
        "movie_id", "title", "rating_date", "n", "n_total"
    )


def summarize_ratings_by_month(ratings: DataFrame) -> DataFrame:
    """Return the rating count, mean rating, active users and new users per calendar month."""
    dated_df = _filter_dated_ratings(filter_valid_ratings(ratings)).withColumn(
        "month_start", trunc("rating_date", "month")
    )
    first_month = F.min("month_start").over(Window.partitionBy("user_id"))
    return (
        _totals(dated_df, "user_id", "month_start")
        .withColumn("is_new", col("month_start") == first_month)
        .groupBy("month_start")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
            count("*").alias("n_users"),
            count_if("is_new").alias("n_new_users"),
        )
    )


def summarize_ratings_by_popularity(ratings: DataFrame) -> DataFrame:
    """Return the mean and stddev of per-movie mean ratings, in power-of-two rating count bands."""
    movie_mean = col("total") / col("n")
    return (
        _totals(filter_valid_ratings(ratings), "movie_id")
        .groupBy(floor_to_power(col("n"), 2).alias("band"))
        .agg(
            count("*").alias("n_movies"),
            F.sum("n").alias("n_ratings"),
            avg(movie_mean).alias("mean_of_means"),
            stddev_samp(movie_mean).alias("sd_of_means"),
        )
    )


def _totals(ratings: DataFrame, *keys: str) -> DataFrame:
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )


def _filter_dated_ratings(ratings: DataFrame) -> DataFrame:
    return with_rating_date(ratings).filter(col("rating_date").isNotNull())
