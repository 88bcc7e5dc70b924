"""Monitor a fitted model against the rating feed to detect when it needs retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.dates import utc_date
from halfstar.models.effects import EffectsModel
from halfstar.operators.enrich import filter_valid_ratings
from halfstar.operators.lookup import narrowed_to
from halfstar.operators.novelty import NOVELTY_KNOWN, get_known_ids, label_novelty
from halfstar.settings import TARGET_RMSE
from halfstar.streaming.sinks import AppendTable, KeyedTable, start_stream
from halfstar.streaming.sources import deduplicate_events

SCORED_EVENTS = AppendTable("scored_events")
DAILY_ERROR_SUMS = KeyedTable(
    "daily_error_sums",
    ("arrival_date",),
    dict.fromkeys(["n", "n_unscored", "squares"], F.sum),
)
NEW_IDS = KeyedTable(
    "new_ids", ("kind", "new_id"), {"n_events": F.sum, "first_event_id": F.min}
)


def score_events(
    feed: DataFrame, model: EffectsModel, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each event to ``SCORED_EVENTS`` exactly once, with its actual and predicted rating."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return model.narrowed_to(batch_df).predict(batch_df)

    events = deduplicate_events(feed, "user_id", "movie_id", "rating")
    return start_stream(events, [(SCORED_EVENTS, score_batch)], output_dir, every)


def track_daily_error(
    feed: DataFrame, model: EffectsModel, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily sums that ``read_daily_errors`` uses to compute current metrics."""
    error = col("rating") - col("pred")

    def aggregate_errors(batch_df: DataFrame) -> DataFrame:
        scored_df = model.narrowed_to(batch_df).predict(batch_df)
        return scored_df.groupBy(*DAILY_ERROR_SUMS.keys).agg(
            count("*").alias("n"),
            count_if(error.isNull()).alias("n_unscored"),
            F.sum(error * error).alias("squares"),
        )

    dated_df = filter_valid_ratings(feed).withColumn(
        "arrival_date", utc_date(unix_seconds("arrived_at"))
    )
    events = deduplicate_events(
        dated_df, "user_id", "movie_id", "rating", "arrival_date"
    )
    return start_stream(
        events, [(DAILY_ERROR_SUMS, aggregate_errors)], output_dir, every
    )


def read_daily_errors(
    spark: SparkSession, output_dir: str, target_rmse: float = TARGET_RMSE
) -> DataFrame:
    """Return coverage and RMSE per UTC arrival date, and whether the RMSE meets the target."""
    error_sums = DAILY_ERROR_SUMS.read(spark, output_dir)
    daily_df = error_sums.withColumn(
        "rmse_scored", expr("sqrt(try_divide(squares, n - n_unscored))")
    )
    return daily_df.withColumn("meets_target", col("rmse_scored") < target_rmse).drop(
        "squares"
    )


def track_new_ids(
    feed: DataFrame, ratings: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Record in ``NEW_IDS`` the users and movies with events but no valid historical rating."""
    known_ids = get_known_ids(filter_valid_ratings(ratings))
    novelty = col("novelty")

    def count_events_by_new_id(batch_df: DataFrame) -> DataFrame:
        return (
            label_novelty(batch_df, narrowed_to(batch_df, known_ids))
            .filter(novelty != NOVELTY_KNOWN)
            .withColumn("user", when(novelty != "new_movie", col("user_id")))
            .withColumn("movie", when(novelty != "new_user", col("movie_id")))
            .unpivot("event_id", ["user", "movie"], *NEW_IDS.keys)
            .dropna()
            .groupBy(*NEW_IDS.keys)
            .agg(
                count("*").alias("n_events"), F.min("event_id").alias("first_event_id")
            )
        )

    events = deduplicate_events(feed, "user_id", "movie_id")
    return start_stream(events, [(NEW_IDS, count_events_by_new_id)], output_dir, every)
