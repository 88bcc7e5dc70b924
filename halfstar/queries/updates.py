"""Apply new ratings and catalogue corrections in batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from halfstar.functions.dates import utc_date
from halfstar.plans import refresh
from halfstar.plans.training import read_model
from halfstar.sources.tables import read_ratings, read_table
from halfstar.storage.scratch import resolve_output_folder


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the ratings, keeping the latest per user and movie."""
    feed = read_table(spark, data_dir, "rating_feed")
    ratings = read_ratings(spark, data_dir)
    merged = refresh.merge_ratings(
        feed, resolve_output_folder(spark, output_dir), initial=ratings
    )
    return merged.drop("event_id")


def upsert_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected movies into a stored copy of the catalogue."""
    updates, movies = (
        read_table(spark, data_dir, name) for name in ("movie_updates", "movies")
    )
    merged = refresh.merge_movies(
        updates, resolve_output_folder(spark, output_dir), initial=movies
    )
    return merged.drop("changed_at", "update_id")


def refresh_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert rating and movie changes, then replace the stored four-effect model."""
    folder = resolve_output_folder(spark, output_dir)
    refresh.refresh_model(
        read_table(spark, data_dir, "rating_feed"),
        read_table(spark, data_dir, "movie_updates"),
        folder,
        initial_ratings=read_ratings(spark, data_dir),
        initial_movies=read_table(spark, data_dir, "movies"),
    )
    return read_model(spark, folder).as_table().drop("lam")


def refresh_from_latest_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a daily incremental refresh, using stored sums and only the feed's latest day."""
    folder = resolve_output_folder(spark, output_dir)
    feed = read_table(spark, data_dir, "rating_feed")
    arrival_date = utc_date(unix_seconds("arrived_at"))
    is_latest = arrival_date.eqNullSafe(feed.agg(F.max(arrival_date)).first()[0])
    refresh.merge_ratings(
        feed.filter(~is_latest), folder, initial=read_ratings(spark, data_dir)
    )
    refresh.get_current_movie_sums(spark, folder)

    updates, movies = (
        read_table(spark, data_dir, name) for name in ("movie_updates", "movies")
    )
    refresh.refresh_model(
        feed.filter(is_latest), updates, folder, initial_movies=movies
    )
    return read_model(spark, folder).as_table().drop("lam")
