"""Exploratory analysis and data profiling queries for the ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import explore, profile, sketches
from halfstar.operators.audit import audit_inputs
from halfstar.operators.draw import HoldoutSpec
from halfstar.operators.enrich import with_movie_details
from halfstar.operators.splits import OUTER, split_holdout
from halfstar.plans import report
from halfstar.sources.tables import (
    read_catalogue,
    read_ratings,
    read_ratings_and_catalogue,
)
from halfstar.storage.scratch import resolve_output_folder, scratch_scope


def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the ratings and catalogue that would bias splits and models."""
    return audit_inputs(*read_ratings_and_catalogue(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema and dimensions of the enriched ratings."""
    ratings, catalogue = read_ratings_and_catalogue(spark, data_dir)
    return profile.describe_table_shape(ratings, catalogue.drop("movie_id").schema)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five enriched ratings, ordered by user and movie."""
    return explore.preview(*read_ratings_and_catalogue(spark, data_dir))


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's release year from its title."""
    return read_catalogue(spark, data_dir).select("movie_id", "title", "release_year")


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all valid ratings, which is the baseline for every model."""
    return explore.compute_global_mean(read_ratings(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of ratings, distinct users and distinct rated movies."""
    return explore.compute_distinct_counts(read_ratings(spark, data_dir))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for each enriched ratings column."""
    return explore.summarize_rating_columns(
        *read_ratings_and_catalogue(spark, data_dir)
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value."""
    return explore.rating_distribution(read_ratings(spark, data_dir))


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie."""
    return explore.count_by(read_ratings(spark, data_dir), "movie_id")


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user."""
    return explore.count_by(read_ratings(spark, data_dir), "user_id")


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rating counts per movie, with logarithmic bins."""
    return explore.activity_histogram(
        read_ratings(spark, data_dir), "movie_id", "n_movies"
    )


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rating counts per user, with logarithmic bins."""
    return explore.activity_histogram(
        read_ratings(spark, data_dir), "user_id", "n_users"
    )


def title_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per (date, title) pair."""
    return explore.title_day_counts(*read_ratings_and_catalogue(spark, data_dir))


def genres_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genre combinations by rating count."""
    return explore.top_genres(*read_ratings_and_catalogue(spark, data_dir), k=None)


def top_title_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten (date, title) pairs with the most ratings."""
    return explore.top_title_days(*read_ratings_and_catalogue(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five genre combinations with the most ratings."""
    return explore.top_genres(*read_ratings_and_catalogue(spark, data_dir))


def mean_rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per release year."""
    return explore.mean_rating_by(
        *read_ratings_and_catalogue(spark, data_dir), "release_year"
    )


def year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend, with standard errors, to the yearly mean ratings."""
    return explore.year_trend(mean_rating_by_year(spark, data_dir))


def year_trend_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend to the yearly mean ratings of each genre combination."""
    return explore.compute_year_trend_by_genres(
        *read_ratings_and_catalogue(spark, data_dir)
    )


def peak_day_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day on which each movie was rated most often."""
    return explore.find_peak_day_per_movie(*read_ratings_and_catalogue(spark, data_dir))


def rating_habits_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize active users and rating values by month."""
    return explore.summarize_ratings_by_month(read_ratings(spark, data_dir))


def popularity_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the mean and spread of movie ratings vary with popularity."""
    return explore.summarize_ratings_by_popularity(read_ratings(spark, data_dir))


@scratch_scope()
def explore_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all tables of the exploratory report, excluding the validation set."""
    ratings, catalogue = read_ratings_and_catalogue(spark, data_dir)
    development = split_holdout(ratings, HoldoutSpec(OUTER)).rest.rows
    return report.explore_report(
        development, catalogue, resolve_output_folder(spark, output_dir)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts, overall and per calendar year."""
    return sketches.estimate_distinct_counts_by_year(read_ratings(spark, data_dir))


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the numeric columns in a single scan."""
    ratings, catalogue = read_ratings_and_catalogue(spark, data_dir)
    numeric_df = with_movie_details(
        ratings, catalogue.select("movie_id", "release_year")
    )
    return sketches.estimate_column_quartiles(numeric_df, numeric_df.columns)


def approx_top_title_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent (date, title) pairs without keeping a count for every pair."""
    pairs = explore.select_title_days(*read_ratings_and_catalogue(spark, data_dir))
    return sketches.find_heavy_hitters(pairs, explore.TOP_TITLE_DAYS)
