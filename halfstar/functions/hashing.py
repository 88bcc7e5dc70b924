"""Salted hashes used instead of random numbers, so that sampling is independent of row order."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

PAIR_HASH_DIGITS = 8
PAIR_HASH_RANGE = 16**PAIR_HASH_DIGITS


def digest(salt: str, *columns: str) -> Column:
    """Return the hex MD5 of ``salt|value|value...``, skipping nulls and their separators."""
    return md5(concat_ws("|", lit(salt), *columns))


def hex_prefix_to_int(hex_digest: Column, n_digits: int) -> Column:
    """Parse the first ``n_digits`` characters of a hex digest as an integer."""
    return conv(substring(hex_digest, 1, n_digits), 16, 10).cast("long")


def user_movie_hash(salt: str) -> Column:
    """Hash ``(user_id, movie_id)`` to a uniformly distributed integer in ``[0, PAIR_HASH_RANGE)``."""
    return hex_prefix_to_int(digest(salt, "user_id", "movie_id"), PAIR_HASH_DIGITS)
