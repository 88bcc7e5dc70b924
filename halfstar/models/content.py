"""Content-based model that represents movies by release year and genres, to handle cold start."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from halfstar.functions.numbers import double
from halfstar.models.fitting import compute_movie_totals
from halfstar.operators.enrich import select_model_columns, with_movie_details
from halfstar.operators.lookup import attach
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized

EFFECT_KEYS = {
    "b_genres": ("genres",),
    "b_year": ("release_year",),
    "b_year_genres": ("release_year", "genres"),
    "b_user": ("user_id",),
    "b_user_genres": ("user_id", "genres"),
}


@dataclass(frozen=True)
class ContentSettings:
    """The content and user preference effects to fit, in fitting order."""

    contents: tuple[str, ...] = ("b_genres", "b_year", "b_year_genres")
    tastes: tuple[str, ...] = ("b_user", "b_user_genres")
    penalty: float = 5.0


DEFAULT_CONTENT_SETTINGS = ContentSettings()


@dataclass(frozen=True)
class ContentModel:
    """The global mean and the content and user preference effect tables, indexed by join keys."""

    mean: float | None
    tables: dict[tuple[str, ...], Sized]

    def predict(self, pairs_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
        """Add ``pred`` to every row. Effects not seen in training default to zero."""
        enriched_df = with_movie_details(
            pairs_df, catalogue_df.select("movie_id", "release_year", "genres")
        )
        effect_names = [
            name for name, keys in EFFECT_KEYS.items() if keys in self.tables
        ]
        pred = sum(map(zeroifnull, effect_names), double(self.mean))
        joined_df = attach(enriched_df, self.tables, null_is_key=True)
        return joined_df.select(*pairs_df.columns, pred.alias("pred"))


def fit_content(
    ratings_df: DataFrame,
    catalogue_df: DataFrame,
    settings: ContentSettings = DEFAULT_CONTENT_SETTINGS,
) -> ContentModel:
    """Fit the global year and genres effects, then each user's bias and genre preferences."""
    totals = compute_movie_totals(ratings_df, catalogue_df)
    by_movie = totals.table.derive(
        totals.table.rows.withColumnsRenamed(
            {"n_movie": "n", "movie_excess": "residual"}
        )
    )
    content_effects = _fit_effects_sequentially(
        by_movie, ("movie_id",), settings.contents, settings.penalty
    )

    expected = sum(map(col, settings.contents), double(totals.mean)).alias("expected")
    movies_df = attach(by_movie.rows, content_effects, null_is_key=True).select(
        "movie_id", "genres", expected
    )
    by_user_genres = materialize(
        attach(
            select_model_columns(ratings_df),
            {"movie_id": by_movie.derive(movies_df)},
        )
        .groupBy("user_id", "genres")
        .agg(
            count("*").alias("n"),
            F.sum(col("rating") - col("expected")).alias("residual"),
        )
    )
    user_effects = _fit_effects_sequentially(
        by_user_genres, ("user_id", "genres"), settings.tastes, settings.penalty
    )
    return ContentModel(totals.mean, content_effects | user_effects)


def _fit_effects_sequentially(
    groups: Sized,
    group_keys: tuple[str, ...],
    effect_names: Sequence[str],
    penalty: float,
) -> dict[tuple[str, ...], Sized]:
    """Fit each effect on the residuals of the previous ones.

    Each row of ``groups`` holds the ``residual`` summed over ``n`` ratings. An effect whose keys
    equal ``group_keys`` needs no further shuffle.
    """
    tables, residual = {}, col("residual")
    for name in effect_names:
        keys = EFFECT_KEYS[name]
        joined_df = attach(groups.rows, tables, null_is_key=True)
        if keys == group_keys:
            effect_df = joined_df.select(
                *keys, (residual / (col("n") + penalty)).alias(name)
            )
        else:
            effect_df = joined_df.groupBy(*keys).agg(
                (F.sum(residual) / (F.sum("n") + penalty)).alias(name)
            )
        tables[keys] = materialize(effect_df)
        residual -= col("n") * col(name)
    return tables
