"""Running aggregates of the rating feed. Results are independent of event order and batching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.numbers import snap_to_zero
from halfstar.models.fitting import MovieTotals, aggregate_by_movie
from halfstar.operators.enrich import filter_valid_ratings, with_rating_date
from halfstar.operators.explore import count_by
from halfstar.operators.lookup import attach, narrowed_to
from halfstar.settings import DEFAULT_PENALTY
from halfstar.sources.schemas import RATINGS
from halfstar.storage.published import find_current_version, publish, read_published
from halfstar.storage.sized import compute_stats
from halfstar.streaming.sinks import KeyedTable, start_stream
from halfstar.streaming.sources import deduplicate_events

TITLE_DAY_COUNTS = KeyedTable(
    "title_day_counts", ("rating_date", "title"), {"n": F.sum}
)
CURRENT_RATINGS = KeyedTable("current_ratings", ("user_id", "movie_id"))
FEED_MOVIE_SUMS = KeyedTable("movie_sums/feed", ("movie_id",))
STORED_MOVIE_SUMS = "movie_sums/stored"


def track_title_day_counts(
    feed: DataFrame, catalogue: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain event counts per rating date and title in ``TITLE_DAY_COUNTS``."""
    events = with_rating_date(deduplicate_events(feed, "movie_id", "rated_secs"))
    title_lookup = {"movie_id": compute_stats(catalogue.select("movie_id", "title"))}

    def count_events(batch_df: DataFrame) -> DataFrame:
        return count_by(
            attach(batch_df, narrowed_to(batch_df, title_lookup)),
            *TITLE_DAY_COUNTS.keys,
        )

    return start_stream(events, [(TITLE_DAY_COUNTS, count_events)], output_dir, every)


def track_current_ratings(
    feed: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid rating per user and movie into ``CURRENT_RATINGS``.

    Ratings are ordered by rating time, with ties broken by event ID.
    """
    latest = F.max(struct("rated_secs", "event_id", "rating")).alias("latest")
    value_columns = [
        "latest.event_id",
        "latest.rating",
        "latest.rated_secs",
        "n_events",
    ]
    latest_ratings = (
        deduplicate_events(filter_valid_ratings(feed), *RATINGS.names)
        .groupBy(*CURRENT_RATINGS.keys)
        .agg(latest, count("*").alias("n_events"))
        .select(*CURRENT_RATINGS.keys, *value_columns)
    )
    return start_stream(
        latest_ratings,
        [(CURRENT_RATINGS, lambda batch_df: batch_df)],
        output_dir,
        every,
    )


def track_movie_effects(
    feed: DataFrame, ratings: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the per-movie sums that ``read_movie_effects`` uses to compute current effects.

    Sums are stored instead of effects because every event shifts the global mean and therefore
    every effect. The historical ``ratings`` are aggregated once, when the job first starts.
    """
    stored_path = f"{output_dir}/{STORED_MOVIE_SUMS}"
    if find_current_version(ratings.sparkSession, stored_path) is None:
        publish(aggregate_by_movie(ratings), stored_path)
    feed_sums = aggregate_by_movie(
        deduplicate_events(filter_valid_ratings(feed), "movie_id", "rating")
    )
    return start_stream(
        feed_sums, [(FEED_MOVIE_SUMS, lambda batch_df: batch_df)], output_dir, every
    )


def read_movie_effects(
    spark: SparkSession, output_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return each movie's current regularized effect and rating counts.

    ``n`` counts all ratings and ``n_new`` counts those that came from the feed.
    """
    stored_sums = read_published(spark, f"{output_dir}/{STORED_MOVIE_SUMS}")
    feed_sums = FEED_MOVIE_SUMS.read(spark, output_dir).withColumn(
        "n_new", col("n_movie")
    )
    combined_sums = (
        stored_sums.withColumn("n_new", lit(0))
        .unionByName(feed_sums)
        .groupBy("movie_id")
        .agg(*(F.sum(name).alias(name) for name in ("n_movie", "total", "n_new")))
    )
    effect_column = snap_to_zero(col("b_movie")).alias("b_movie")
    effects_df = MovieTotals.of(combined_sums).effects(penalty).rows
    return effects_df.select(
        "movie_id", col("n_movie").alias("n"), "n_new", effect_column
    )
