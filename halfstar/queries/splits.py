"""Enrich the ratings and split them for training and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from halfstar.operators.audit import audit_splits
from halfstar.operators.draw import HoldoutSpec, hash_holdout, stratified_holdout
from halfstar.operators.enrich import with_movie_details, with_rating_date
from halfstar.operators.novelty import NOVELTY_KNOWN, with_novelty
from halfstar.operators.splits import INNER, OUTER, split_holdout, split_ratings
from halfstar.plans import prepare
from halfstar.plans.growing_splits import add_to_splits, read_growing_splits
from halfstar.session import union_all
from halfstar.sources.tables import (
    read_ratings,
    read_ratings_and_catalogue,
    read_table,
    get_table_fingerprint,
)
from halfstar.storage.scratch import resolve_output_folder

MODEL_COLUMNS = (
    "user_id",
    "movie_id",
    "rating",
    "title",
    "genres",
    "release_year",
    "split",
)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add title, genres, release year and rating date to every rating."""
    return with_rating_date(
        with_movie_details(*read_ratings_and_catalogue(spark, data_dir))
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag an exact, deterministic 10% sample of each rating quartile as held out."""
    return stratified_holdout(read_ratings(spark, data_dir), HoldoutSpec(OUTER))


def approx_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 10% of user-movie pairs by hash, so assignments are stable as data grows."""
    return hash_holdout(read_ratings(spark, data_dir))


def holdout_return_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split off a validation set, moving cold-start holdout rows back to the development set."""
    holdout = split_holdout(read_ratings(spark, data_dir), HoldoutSpec(OUTER))
    subsets = [
        (holdout.kept, "development", False),
        (holdout.cold, "development", True),
        (holdout.warm, "validation", False),
    ]
    return union_all(
        df.withColumns({"side": lit(side), "returned": lit(returned)})
        for df, side, returned in subsets
    )


def holdout_drop_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split off a test set, dropping cold-start holdout rows because they can't be scored."""
    holdout = split_holdout(read_ratings(spark, data_dir), HoldoutSpec(INNER))
    train = holdout.kept.withColumn("side", lit("train"))
    return train.unionByName(holdout.warm.withColumn("side", lit("test")))


def prepare_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched ratings as train, test, dropped and validation sets."""
    ratings, catalogue = read_ratings_and_catalogue(spark, data_dir)
    splits_df = prepare.prepare_splits(
        ratings, catalogue, resolve_output_folder(spark, output_dir)
    )
    return splits_df.select(*MODEL_COLUMNS)


def add_feed_to_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rating splits, then add the feed events incrementally without a full re-split."""
    folder = resolve_output_folder(spark, output_dir)
    events = read_table(spark, data_dir, "rating_feed").distinct()
    for table_name, df in (
        ("ratings", read_ratings(spark, data_dir)),
        ("rating_feed", events),
    ):
        add_to_splits(
            df,
            f"{table_name} {get_table_fingerprint(spark, data_dir, table_name)}",
            folder,
        )
    return read_growing_splits(spark, folder)


def ingest_and_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw rating and catalogue lines and write the splits in one job."""
    raw_dfs = [
        read_table(spark, data_dir, name) for name in ("rating_lines", "movie_lines")
    ]
    return prepare.ingest_and_split(
        *raw_dfs, resolve_output_folder(spark, output_dir)
    ).select(*MODEL_COLUMNS)


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit split sizes, balance, cold-start rows and leakage from duplicate user-movie pairs."""
    return audit_splits(split_ratings(read_ratings(spark, data_dir)).labelled())


def warm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose user and movie both occur in the stored ratings."""
    return (
        _label_feed_novelty(spark, data_dir)
        .filter(col("novelty") == NOVELTY_KNOWN)
        .drop("novelty")
    )


def cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows with an unseen user or movie, with ``reason`` indicating which."""
    cold_start_df = _label_feed_novelty(spark, data_dir).filter(
        col("novelty") != NOVELTY_KNOWN
    )
    return cold_start_df.withColumnRenamed("novelty", "reason")


def _label_feed_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "rating_feed").drop("arrived_at")
    return with_novelty(feed, read_ratings(spark, data_dir))
