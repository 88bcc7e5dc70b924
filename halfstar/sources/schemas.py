"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATINGS = StructType(
    [
        StructField("user_id", LongType(), nullable=False),
        StructField("movie_id", LongType(), nullable=False),
        StructField("rating", DoubleType()),
        StructField("rated_secs", LongType()),
    ]
)

MOVIES = StructType(
    [
        StructField("movie_id", LongType(), nullable=False),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

RATING_FEED_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), nullable=False),
        *RATINGS,
        StructField("arrived_at", TimestampType(), nullable=False),
    ]
)

MOVIE_UPDATES_SCHEMA = StructType(
    [
        StructField("update_id", LongType(), nullable=False),
        *MOVIES,
        StructField("changed_at", TimestampType(), nullable=False),
    ]
)

SCORE_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), nullable=False),
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
    ]
)

LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), nullable=False),
        StructField("file_name", StringType(), nullable=False),
        StructField("raw_line", StringType()),
    ]
)

ARCHIVES_SCHEMA = StructType(
    [
        StructField("archive_id", LongType(), nullable=False),
        StructField("file_name", StringType(), nullable=False),
        StructField("zip_bytes", BinaryType()),
    ]
)

TABLE_SCHEMAS = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "rating_feed": RATING_FEED_SCHEMA,
    "movie_updates": MOVIE_UPDATES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "rating_archives": ARCHIVES_SCHEMA,
}
