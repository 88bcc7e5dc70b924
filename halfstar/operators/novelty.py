"""Label cold-start rows, whose user or movie does not appear in the rating history."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from halfstar.operators.lookup import attach
from halfstar.session import run_concurrently
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized

NOVELTY_KNOWN = "known"


def novelty(user_known: Column, movie_known: Column) -> Column:
    """Return the cold-start label: ``known``, ``new_user``, ``new_movie`` or ``new_both``."""
    return (
        when(user_known & movie_known, NOVELTY_KNOWN)
        .when(movie_known, "new_user")
        .when(user_known, "new_movie")
        .otherwise("new_both")
    )


def get_known_ids(history: DataFrame) -> dict[str, Sized]:
    """Return the distinct user and movie ids in ``history`` as lookups for ``label_novelty``."""

    def build_id_lookup(key: str, flag_name: str) -> tuple[str, Sized]:
        return key, materialize(
            history.select(key, lit(True).alias(flag_name)).distinct()
        )

    jobs = partial(build_id_lookup, "user_id", "user_known"), partial(
        build_id_lookup, "movie_id", "movie_known"
    )
    return dict(run_concurrently(history.sparkSession, *jobs))


def label_novelty(df: DataFrame, known_ids: dict[str, Sized]) -> DataFrame:
    """Add a ``novelty`` column using the lookup tables from ``get_known_ids``."""
    label = novelty(col("user_known").isNotNull(), col("movie_known").isNotNull())
    return attach(df, known_ids).select(*df.columns, label.alias("novelty"))


def with_novelty(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add a ``novelty`` column based on the ids present in ``history``."""
    return label_novelty(df, get_known_ids(history))
