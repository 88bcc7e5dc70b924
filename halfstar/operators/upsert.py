"""Upsert changes into the ratings and the movie catalogue.

The latest version of a key is the maximum of an ordered struct. Unlike a window, this allows
map-side partial aggregation, so a key's versions are never all shuffled to one task. Each record is
stored with its ordering columns, so the result doesn't depend on the order or batching of changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, some, struct, when

from halfstar.operators.bloom import BloomFilter, bloom_inner_join
from halfstar.operators.enrich import filter_valid_ratings, with_release_year
from halfstar.storage.sized import Sized

RATING_KEY_COLUMNS = ("user_id", "movie_id")


def deduplicate_movies(entries: DataFrame, *order_by: str) -> DataFrame:
    """Keep the first catalogue entry for each ``movie_id``, ordered by ``order_by``."""
    other_columns = [
        name for name in entries.columns if name not in ("movie_id", *order_by)
    ]
    first_entries = entries.groupBy("movie_id").agg(
        F.min(struct(*order_by, *other_columns)).alias("first")
    )
    return first_entries.select("movie_id", "first.*")


def upsert_ratings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, with its ``event_id`` and ``status``.

    The greatest ``rated_secs`` takes precedence, with null treated as oldest. Ties are broken by
    the greatest ``event_id`` (null is lowest), then by the highest rating.
    """
    columns = [*RATING_KEY_COLUMNS, "rating", "rated_secs", "event_id"]
    old_df = _add_missing_columns(existing, event_id="bigint").select(
        *columns, lit(True).alias("is_stored")
    )
    new_df = updates.select(*columns, lit(False).alias("is_stored"))
    latest_version = F.max(
        struct("rated_secs", "event_id", "rating", "is_stored")
    ).alias("winner")
    merged = (
        filter_valid_ratings(old_df.union(new_df))
        .groupBy(*RATING_KEY_COLUMNS)
        .agg(latest_version, some("is_stored").alias("known"))
    )
    status = when(~col("known"), "inserted").when(col("winner.is_stored"), "kept")
    return merged.select(
        *RATING_KEY_COLUMNS, "winner.*", status.otherwise("updated").alias("status")
    ).select(*columns, "status")


def upsert_into_merged(
    merged: DataFrame, pending: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert ``updates`` into an earlier ``upsert_ratings`` result and its ``pending`` changes.

    Rows with unchanged keys bypass the shuffle, except for a few false positives from the Bloom
    filter of changed keys.
    """
    changed_keys = pending.select(*RATING_KEY_COLUMNS).union(
        updates.select(*RATING_KEY_COLUMNS)
    )
    bloom_filter = BloomFilter.of(changed_keys, changed_keys.count())
    candidates_df = bloom_filter.possible(merged, *RATING_KEY_COLUMNS).unionByName(
        pending.select(merged.columns)
    )
    unchanged_df = bloom_filter.ruled_out(merged, *RATING_KEY_COLUMNS).withColumn(
        "status", lit("kept")
    )
    return upsert_ratings(candidates_df, updates).unionByName(unchanged_df)


def with_retractions(latest_updates: Sized, existing: DataFrame) -> DataFrame:
    """Add columns that describe how each update changes an existing ``upsert_ratings`` result.

    ``added`` is the new rating and ``retracted`` is the rating it replaces, if any. Both are null
    if the update doesn't supersede the existing version. These two columns are enough to maintain
    sums over the stored ratings incrementally.
    """
    version = struct("rated_secs", "event_id", "rating")
    existing_by_key = bloom_inner_join(
        existing, RATING_KEY_COLUMNS, latest_updates.select(*RATING_KEY_COLUMNS)
    ).groupBy(*RATING_KEY_COLUMNS)
    is_newer = isnull("holder") | (version > col("holder"))
    return latest_updates.rows.join(
        existing_by_key.agg(F.max(version).alias("holder")),
        list(RATING_KEY_COLUMNS),
        "left",
    ).select(
        *latest_updates.rows.columns,
        when(is_newer, col("rating")).alias("added"),
        when(is_newer, col("holder.rating")).alias("retracted"),
    )


def upsert_movies(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each movie's latest update to the catalogue, adding ``release_year`` and ``status``.

    An update overwrites both title and genres, even with null. Nothing is deleted. Each entry keeps
    its update's ``changed_at`` and ``update_id``, so late-arriving older updates are ignored.
    """
    entry = struct("title", "genres").alias("entry")
    version = struct("changed_at", "update_id", entry)
    latest_updates = updates.groupBy("movie_id").agg(F.max(version).alias("new"))
    old_version = col("old")
    latest_version = greatest("old", "new")
    status = when(old_version.isNull(), "inserted").when(
        old_version.entry == latest_version.entry, "kept"
    )
    merged = (
        _add_missing_columns(existing, changed_at="timestamp", update_id="bigint")
        .select("movie_id", version.alias("old"))
        .join(latest_updates, "movie_id", "full")
        .select(
            "movie_id",
            latest_version.alias("winner"),
            status.otherwise("updated").alias("status"),
        )
        .select(
            "movie_id",
            "winner.entry.*",
            "winner.changed_at",
            "winner.update_id",
            "status",
        )
    )
    return with_release_year(merged).select(
        "movie_id",
        "title",
        "genres",
        "release_year",
        "changed_at",
        "update_id",
        "status",
    )


def _add_missing_columns(df: DataFrame, **column_types: str) -> DataFrame:
    """Add each named column that is missing from ``df`` as a null of the given type."""
    missing_columns = (name for name in column_types if name not in df.columns)
    return df.select(
        "*",
        *(lit(None).cast(column_types[name]).alias(name) for name in missing_columns),
    )
