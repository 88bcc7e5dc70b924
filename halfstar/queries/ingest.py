"""Ingest the text and zip exports."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import ingest
from halfstar.sources.tables import read_table
from halfstar.storage.scratch import resolve_output_folder


def ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse rating lines into typed columns and quarantine malformed lines."""
    lines = read_table(spark, data_dir, "rating_lines")
    return ingest.ingest_ratings(lines, resolve_output_folder(spark, output_dir))


def ingest_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse catalogue lines, add release years and quarantine lines without a valid ID."""
    lines = read_table(spark, data_dir, "movie_lines")
    return ingest.ingest_movies(lines, resolve_output_folder(spark, output_dir))


def ingest_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the zip archives into one ratings table enriched with movie titles and genres."""
    archives = read_table(spark, data_dir, "rating_archives")
    return ingest.ingest_archives(archives, resolve_output_folder(spark, output_dir))


def scan_archive_member(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read rating lines from all archives and report archives with no readable rating lines."""
    archives = read_table(spark, data_dir, "rating_archives")
    return ingest.scan_member(
        archives, ingest.RATINGS_MEMBER, resolve_output_folder(spark, output_dir)
    )
