"""Run each streaming job until all available input is processed and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.fitting import fit_effects
from halfstar.operators.upsert import deduplicate_movies
from halfstar.sources.delimited import parse_movies
from halfstar.sources.tables import (
    read_catalogue,
    read_ratings,
    read_ratings_and_catalogue,
    read_table,
)
from halfstar.storage.scratch import resolve_output_folder, scratch_scope
from halfstar.streaming import activity, ingest, monitoring
from halfstar.streaming.sources import read_table_stream


@scratch_scope()
def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming rating lines, join catalogue data and quarantine malformed lines."""
    lines = read_table_stream(spark, data_dir, "rating_lines")
    folder = resolve_output_folder(spark, output_dir)
    parsed_movies = parse_movies(
        read_table(spark, data_dir, "movie_lines")
    ).accepted.drop("file_name")
    catalogue = deduplicate_movies(parsed_movies, "line_id").drop("line_id")
    ingest.ingest_landed_ratings(lines, catalogue, folder).awaitTermination()
    return ingest.LANDED_RATINGS.read(spark, folder)


def stream_title_day_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running event counts per rating date and title, including late events."""
    feed = _read_feed_stream(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    activity.track_title_day_counts(
        feed, read_catalogue(spark, data_dir), folder
    ).awaitTermination()
    return activity.TITLE_DAY_COUNTS.read(spark, folder)


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and movie, handling updated, late and replayed events."""
    feed = _read_feed_stream(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    activity.track_current_ratings(feed, folder).awaitTermination()
    return activity.CURRENT_RATINGS.read(spark, folder)


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the regularized movie effects, initialized from the stored ratings."""
    feed = _read_feed_stream(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    activity.track_movie_effects(
        feed, read_ratings(spark, data_dir), folder
    ).awaitTermination()
    return activity.read_movie_effects(spark, folder)


@scratch_scope()
def stream_score_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming rating with a static four-effect model and log the prediction."""
    feed = _read_feed_stream(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    model = fit_effects(*read_ratings_and_catalogue(spark, data_dir))
    monitoring.score_events(feed, model, folder).awaitTermination()
    return monitoring.SCORED_EVENTS.read(spark, folder)


@scratch_scope()
def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor a static two-effect model's daily coverage and RMSE against the target RMSE."""
    feed = _read_feed_stream(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    model = fit_effects(read_ratings(spark, data_dir))
    monitoring.track_daily_error(feed, model, folder).awaitTermination()
    return monitoring.read_daily_errors(spark, folder)


@scratch_scope()
def stream_new_users_and_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track cold-start users and movies that appear in the feed but not in the training data."""
    feed = _read_feed_stream(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    monitoring.track_new_ids(
        feed, read_ratings(spark, data_dir), folder
    ).awaitTermination()
    return monitoring.NEW_IDS.read(spark, folder)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "rating_feed")
