"""Read and parse headerless, ``::``-delimited text files.

Lines are split with string functions. A CSV reader would interpret quotes in titles as syntax and
could not report why a line was rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    split,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, LongType, StructType

from halfstar.functions.text import drop_carriage_return, parse_decimal, parse_integer
from halfstar.operators.enrich import with_release_year
from halfstar.operators.lookup import attach
from halfstar.operators.ranking import with_running_total
from halfstar.sources.schemas import MOVIES, RATINGS
from halfstar.storage.scratch import materialize

DELIMITER = "::"
MISSING_VALUES = ("", "NA")
NUMBER_PARSERS = {LongType(): parse_integer, DoubleType(): parse_decimal}
# Fast-path patterns that cover nearly all lines. A matching line needs no per-field validation.
SIMPLE_RATING_LINE_PATTERN = r"\A\d{1,18}+::\d{1,18}+::\d(?:\.\d)?+::\d{1,18}+\r?\z"
SIMPLE_MOVIE_LINE_PATTERN = r"\A\d{1,18}+::"


@dataclass(frozen=True)
class ParseResult:
    """Accepted and rejected lines. Each input line is in exactly one, with its source columns."""

    accepted: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text files as ``line_id``, ``file_name`` and ``raw_line``.

    ``line_id`` starts at 1 and follows file name order, regardless of how Spark splits the files:
    lines are numbered within each file block, then offset by the line count of preceding blocks.
    """
    block_keys = ("file_name", "block_start")
    block_start = col("_metadata.file_block_start").alias("block_start")
    position = monotonically_increasing_id().alias("position")
    lines = materialize(scan_lines(spark.read, folder, block_start, position)).rows
    block_stats = lines.groupBy(*block_keys).agg(
        count("*").alias("n"), F.max("position").alias("last")
    )
    offsets = with_running_total(block_stats, block_keys, col("n"), "last_id").select(
        *block_keys, (col("last_id") - col("last")).alias("shift")
    )
    return attach(lines, {block_keys: materialize(offsets)}).select(
        (col("position") + col("shift")).alias("line_id"), "file_name", "raw_line"
    )


def scan_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, *extra_cols: Column
) -> DataFrame:
    """Read LF-delimited lines as ``file_name`` and ``raw_line``, in batch or streaming mode."""
    return reader.text(folder, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        make_valid_utf8("value").alias("raw_line"),
        *extra_cols,
    )


def read_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read well-formed ratings from a folder of text files in one scan, without line numbers."""
    return parse_ratings(scan_lines(spark.read, folder)).accepted.drop("file_name")


def read_movie_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read catalogue entries from a folder of text files in one scan, without line numbers."""
    return parse_movies(scan_lines(spark.read, folder)).accepted.drop("file_name")


def parse_ratings(lines: DataFrame) -> ParseResult:
    """Parse lines of exactly four fields. The rating and timestamp may be empty or ``NA``."""
    fields = split(drop_carriage_return(col("raw_line")), DELIMITER)
    return _parse_lines(lines, fields, RATINGS, SIMPLE_RATING_LINE_PATTERN)


def parse_movies(lines: DataFrame) -> ParseResult:
    """Parse catalogue lines and add release years. Only lines without a valid id are rejected.

    Missing fields become empty strings, and any extra delimiters remain part of ``genres``.
    """
    tokens = split(drop_carriage_return(col("raw_line")), DELIMITER, len(MOVIES))
    fields = F.slice(concat(tokens, lit([""] * len(MOVIES))), 1, len(MOVIES))
    parsed = _parse_lines(lines, fields, MOVIES, SIMPLE_MOVIE_LINE_PATTERN)
    return ParseResult(with_release_year(parsed.accepted), parsed.rejected)


def _parse_lines(
    lines: DataFrame, fields: Column, schema: StructType, fast_path_pattern: str
) -> ParseResult:
    """Validate and cast lines. Fast-path lines skip validation and are split only for ``accepted``."""
    is_fast_path = col("raw_line").rlike(fast_path_pattern).eqNullSafe(True)
    # Exploding a single-element array stops the optimizer from repeating the split in every check.
    split_lines = lines.withColumn("fields", explode(array(fields)))
    reason = (
        when(col("raw_line").isNull(), "null line")
        .when(col("raw_line").isin("", "\r"), "empty line")
        .when(array_size("fields") != len(schema), f"not {len(schema)} fields")
    )
    typed_cols = []
    for i, field in enumerate(schema):
        raw_value = get("fields", i)
        typed_cols.append(raw_value.try_cast(field.dataType).alias(field.name))
        if parser := NUMBER_PARSERS.get(field.dataType):
            is_allowed_null = trim(raw_value).isin(*MISSING_VALUES) & field.nullable
            reason = reason.when(
                parser(raw_value).isNull() & ~is_allowed_null, f"invalid {field.name}"
            )
    source_cols = [name for name in lines.columns if name != "raw_line"]
    invalid_lines = split_lines.filter(~is_fast_path & reason.isNotNull())
    return ParseResult(
        accepted=split_lines.filter(is_fast_path | reason.isNull()).select(
            *source_cols, *typed_cols
        ),
        rejected=invalid_lines.select(*source_cols, "raw_line", reason.alias("reason")),
    )
