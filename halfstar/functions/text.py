"""Strict string parsing. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, substring, when

# Validate before casting: Spark's casts also accept tabs, exponents, "NaN" and type suffixes.
INTEGER = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a long; null on overflow."""
    return when(text.rlike(INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a double in the ``parse_integer`` format, with an optional fractional part."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def drop_carriage_return(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def release_year(title: Column) -> Column:
    """Parse the release year from up to four characters preceding the title's last character.

    Parsing is purely positional: ``A (1999)`` and ``A [1999]`` give 1999, and ``2012`` gives 201.
    """
    return parse_integer(substring(title, -5, 4)).cast("int")
