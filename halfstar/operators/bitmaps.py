"""Exact sets of 64-bit ids as sparse bitmaps, which can be stored, merged and counted.

Each row holds the ``bits`` for the 64 ids in one ``word``, and empty words are omitted. Sequential
ids therefore need one row per 64 ids, and sparse ids at most one row each. Spark's built-in bitmaps
take 4 KB for every non-empty range, which is too expensive for sparse ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, shiftright

from halfstar.operators.lookup import attach
from halfstar.session import union_all
from halfstar.storage.sized import Sized


def build_id_bitmaps(ratings: DataFrame, *existing_bitmaps: DataFrame) -> DataFrame:
    """Build user and movie id bitmaps and merge them with ``existing_bitmaps`` of other ratings.

    ``n`` is the number of ratings that contribute to each word. A null id maps to a null word.
    """
    stack_expr = (
        "stack(2, true, bigint(user_id), false, bigint(movie_id)) AS (is_user, id)"
    )
    ids_df = ratings.selectExpr(stack_expr)
    bit_expr = "shiftleft(1L, int(zeroifnull(id) & 63)) AS bits"
    words_df = union_all(
        [
            ids_df.selectExpr("is_user", "id >> 6 AS word", bit_expr, "1L AS n"),
            *existing_bitmaps,
        ]
    )
    agg_cols = bit_or("bits").alias("bits"), F.sum("n").alias("n")
    return words_df.groupBy("is_user", "word").agg(*agg_cols)


def with_membership_flag(
    df: DataFrame, bitmaps: Sized, is_user: Column, id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: whether ``id_col`` is in the user or movie bitmap, as set by ``is_user``."""
    join_keys = {"_is_user": is_user, "_word": shiftright(col(id_col).cast("long"), 6)}
    words = bitmaps.derive(
        bitmaps.rows["is_user", "word", "bits"].toDF(*join_keys, "_bits")
    )
    is_member = expr(f"(getbit(_bits, int({id_col} & 63)) = 1) IS TRUE").alias(
        output_col
    )
    return attach(df.withColumns(join_keys), {tuple(join_keys): words}).select(
        *df.columns, is_member
    )


def count_ids(bitmaps: DataFrame) -> DataFrame:
    """Return the exact ``n_rows``, ``n_users`` and ``n_movies`` from ``build_id_bitmaps`` output."""
    return bitmaps.selectExpr(
        "zeroifnull(sum(n) FILTER (WHERE is_user)) AS n_rows",
        "zeroifnull(sum(bit_count(bits)) FILTER (WHERE is_user)) AS n_users",
        "zeroifnull(sum(bit_count(bits)) FILTER (WHERE NOT is_user)) AS n_movies",
    )
