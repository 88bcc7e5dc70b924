"""Publish model-ready train, test and validation sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from halfstar.functions.numbers import finite_or_null
from halfstar.operators.lookup import attach
from halfstar.operators.splits import Splits, split_ratings
from halfstar.plans.ingest import ingest_catalogue, ingest_ratings
from halfstar.session import run_concurrently
from halfstar.settings import DEFAULT_SETTINGS, Settings
from halfstar.sources.schemas import RATINGS
from halfstar.storage.published import publish, publish_partitions, read_published
from halfstar.storage.scratch import scratch_scope
from halfstar.storage.sized import compute_stats

SPLITS_TABLE = "splits"
SPLIT_REPORT_TABLE = "split_report"


@scratch_scope()
def prepare_splits(
    ratings: DataFrame,
    catalogue: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the valid ratings enriched with movie details, partitioned by ``split``.

    ``split_report`` records how many rows were excluded for a missing or non-finite rating.
    """
    invalid_count = count_if(finite_or_null(col("rating")).isNull())
    report = ratings.agg(
        count("*").alias("n_rows"), invalid_count.alias("n_without_rating")
    )
    splits, movies, _ = run_concurrently(
        ratings.sparkSession,
        lambda: split_ratings(ratings, settings.seed, settings.holdout_share),
        lambda: compute_stats(catalogue),
        lambda: publish(report, f"{output_dir}/{SPLIT_REPORT_TABLE}"),
    )
    partitions = {
        name: attach(split_df, {"movie_id": movies}, like=ratings)
        for name, split_df in splits.by_name().items()
    }
    return publish_partitions(partitions, "split", f"{output_dir}/{SPLITS_TABLE}")


def ingest_and_split(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest both text exports and prepare the splits from them."""
    ratings, catalogue = run_concurrently(
        rating_lines.sparkSession,
        lambda: ingest_ratings(rating_lines, output_dir),
        lambda: ingest_catalogue(movie_lines, output_dir),
    )
    return prepare_splits(ratings, catalogue, output_dir, settings)


def read_splits(spark: SparkSession, output_dir: str) -> Splits:
    """Read the published splits. Each scans only its own partition and the rating columns."""
    splits_df = read_published(spark, f"{output_dir}/{SPLITS_TABLE}")
    return Splits.from_labelled(splits_df.select(*RATINGS.names, "split"))
