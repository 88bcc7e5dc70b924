"""Readers for input tables stored as ``<data_dir>/<name>.parquet``, each a file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.enrich import deduplicate_valid_events, with_release_year
from halfstar.sources.schemas import TABLE_SCHEMAS
from halfstar.storage.progress import file_stamp


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Return the fingerprint of a table's files, as computed by ``file_stamp``."""
    return file_stamp(spark, f"{data_dir}/{name}.parquet")


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``movies`` table and add release years."""
    return with_release_year(read_table(spark, data_dir, "movies"))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``ratings`` table."""
    return read_table(spark, data_dir, "ratings")


def read_ratings_and_catalogue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ratings and the movie catalogue, the inputs to most jobs."""
    return read_ratings(spark, data_dir), read_catalogue(spark, data_dir)


def read_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated ``rating_feed`` events that have a valid rating."""
    return deduplicate_valid_events(read_table(spark, data_dir, "rating_feed"))
