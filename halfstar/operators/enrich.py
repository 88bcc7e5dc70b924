"""Filter valid ratings and enrich them with movie and date attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.functions.dates import utc_date
from halfstar.functions.numbers import is_finite
from halfstar.functions.text import release_year
from halfstar.operators.lookup import attach
from halfstar.storage.sized import compute_stats


def filter_valid_ratings(df: DataFrame) -> DataFrame:
    """Return the rows with a finite rating. The rating range is not validated."""
    return df.filter(is_finite(col("rating")))


def select_model_columns(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings with only the three columns that a model needs."""
    return filter_valid_ratings(ratings).select("user_id", "movie_id", "rating")


def deduplicate_valid_events(events: DataFrame) -> DataFrame:
    """Return the feed events with a finite rating, dropping duplicate deliveries."""
    return (
        filter_valid_ratings(events)
        .select("event_id", "user_id", "movie_id", "rating")
        .distinct()
    )


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add ``release_year``. Titles are parsed once per movie, before any join to ratings."""
    return movies.withColumn("release_year", release_year(col("title")))


def with_rating_date(df: DataFrame) -> DataFrame:
    """Add ``rating_date``, the UTC date of ``rated_secs``."""
    return df.withColumn("rating_date", utc_date(col("rated_secs")))


def with_movie_details(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left-join the catalogue on ``movie_id``; its columns are null for unmatched movies."""
    return attach(df, {"movie_id": compute_stats(catalogue)})
