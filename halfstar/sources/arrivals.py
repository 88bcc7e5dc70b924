"""Incrementally read the Parquet files added to a folder since a job last read it."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import create_small_dataframe
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized

GLOB_METACHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")


def list_files(spark: SparkSession, path: str) -> Sized:
    """Recursively list each data file's path, length and modification time without opening it."""
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return materialize(listing.drop("content"))


def find_new_files(files: Sized, known_files: Sized) -> Sized | None:
    """Return the files not in ``known_files``, or None if a known file was deleted or modified."""
    new_files = materialize(files.rows.exceptAll(known_files.rows))
    return new_files if known_files.n_rows + new_files.n_rows == files.n_rows else None


def read_files(files: Sized, schema: StructType) -> DataFrame:
    """Read the listed Parquet files. As with any scan, their paths are collected on the driver."""
    spark = files.rows.sparkSession
    if not files.n_rows:
        return create_small_dataframe(spark, [], schema.toDDL())
    paths = (
        GLOB_METACHARACTER_PATTERN.sub(r"\\\g<0>", row.path)
        for row in files.rows.collect()
    )
    return spark.read.schema(schema).parquet(*paths)
