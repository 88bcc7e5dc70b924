"""Refine the four-effect model by refitting each term on the residuals of the other three."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfstar.models.block_sums import SumSpec, UserStep
from halfstar.models.effects import CATEGORY_TERMS, TERM_KEYS, EffectsModel
from halfstar.models.fitting import compute_movie_totals
from halfstar.models.rating_blocks import RatingBlocks, make_regularized_user_step
from halfstar.operators.lookup import attach
from halfstar.session import create_small_dataframe
from halfstar.settings import DEFAULT_PENALTY
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized, compute_stats

DEFAULT_PASSES = 10
MOVIE_COLUMNS = ("movie_id", "n_movie", "release_year", "genres")


@dataclass(frozen=True)
class BackfitResult:
    """The final model and a per-pass history of ``pass_no``, ``rmse`` and ``objective``."""

    model: EffectsModel
    history: DataFrame


def backfit(
    ratings_df: DataFrame,
    catalogue_df: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    passes: int = DEFAULT_PASSES,
) -> BackfitResult:
    """Update movie, user, year and genres effects in turn. The first pass matches ``fit_effects``.

    The only state carried between passes is one row per movie, which also yields the error metrics.
    """
    if passes < 1:
        raise ValueError("backfitting needs at least one pass")
    totals = compute_movie_totals(ratings_df, catalogue_df)
    blocks = RatingBlocks.prepare(ratings_df, totals.n)
    initial_effects = [lit(0.0).alias(name) for name in ("b_year", "b_genres")]
    movies = totals.table.select(
        *MOVIE_COLUMNS, col("movie_excess").alias("excess"), *initial_effects
    )
    category_keys = {
        t: compute_stats(movies.rows.select(TERM_KEYS[t]).distinct())
        for t in CATEGORY_TERMS
    }
    mean, history = totals.mean, []
    user_step = make_regularized_user_step(
        lambda rating, movie_part: rating - (mean + movie_part), penalty
    )
    for pass_no in range(1, passes + 1):
        movies, offsets_df, categories = _run_pass(
            blocks, movies, category_keys, user_step, _build_error_sums(mean), penalty
        )
        squared_error = max(movies.totals["squared_error"] or 0.0, 0.0)
        objective = squared_error + penalty * (movies.totals["squared_effects"] or 0.0)
        rmse = math.sqrt(squared_error / totals.n) if totals.n else None
        history.append((pass_no, rmse, objective))
    users = blocks.per_user(offsets_df, user_step)
    users = materialize(users.withColumn("n_user", col("n_user").cast("long")))
    blocks.discard()
    tables = {
        "movie": movies.select(*MOVIE_COLUMNS, "b_movie"),
        "user": users,
        **categories,
    }
    return BackfitResult(
        EffectsModel(totals.mean, totals.n, penalty, tables),
        create_small_dataframe(
            ratings_df.sparkSession,
            history,
            "pass_no int, rmse double, objective double",
        ),
    )


def _build_error_sums(mean: float | None) -> SumSpec:
    """Define the per-movie sums. ``excess`` sums the ratings minus the mean and the user effects.

    ``squares`` (of those residuals) and ``user_squares`` (of the user effects) are only meaningful
    when summed over all movies.
    """

    def compute_values(
        rating: np.ndarray, n_user: np.ndarray, b_user: np.ndarray
    ) -> list[np.ndarray]:
        return [rating - mean - b_user, b_user, b_user / n_user]

    products = {"excess": (0,), "squares": (0, 0), "user_squares": (1, 2)}
    return SumSpec(compute_values, products, pooled=("squares", "user_squares"))


def _run_pass(
    blocks: RatingBlocks,
    movies: Sized,
    category_keys: dict[str, Sized],
    user_step: UserStep,
    error_sums: SumSpec,
    penalty: float,
) -> tuple[Sized, DataFrame, dict[str, Sized]]:
    """Return the updated movies, the movie offsets used to fit users, and the category effects.

    ``category_keys`` holds the distinct years and genres, whose size statistics also apply to the
    corresponding effect tables.
    """
    n, excess = col("n_movie"), col("excess")
    b_movie, b_user, b_year, b_genres = (col(f"b_{term}") for term in TERM_KEYS)
    movie_part = b_movie + b_year + b_genres

    new_b_movie = ((excess - n * (b_year + b_genres)) / (n + penalty)).alias("b_movie")
    movies = movies.select(*MOVIE_COLUMNS, new_b_movie, b_year, b_genres)
    offsets_df = movies.rows.select("movie_id", movie_part.alias("movie_part"))
    sums_df = blocks.per_movie(offsets_df, user_step, error_sums)
    movies = materialize(movies.rows.drop("b_year").join(sums_df, "movie_id"))

    def refit_category(
        df: DataFrame, term: str, other_effects: Column
    ) -> tuple[DataFrame, Sized]:
        effect = F.sum(excess - n * other_effects) / (F.sum(n) + penalty)
        key = TERM_KEYS[term]
        agg_exprs = (F.sum(n).alias(f"n_{term}"), effect.alias(f"b_{term}"))
        effect_table = category_keys[term].derive(df.groupBy(key).agg(*agg_exprs))
        df = attach(
            df.drop(f"b_{term}"),
            {key: effect_table},
            null_is_key=True,
            like=movies.rows,
        )
        return df, effect_table

    movies_df, year_effects = refit_category(movies.rows, "year", b_movie + b_genres)
    movies_df, genre_effects = refit_category(movies_df, "genres", b_movie + b_year)
    # Allocate the squared year and genres effects to movies in proportion to their rating counts.
    category_squares = n * (b_year**2 / col("n_year") + b_genres**2 / col("n_genres"))
    state = materialize(
        movies_df,
        squared_error=F.sum(
            col("squares") - 2 * movie_part * excess + n * movie_part**2
        ),
        squared_effects=F.sum(b_movie**2 + col("user_squares") + category_squares),
    )
    return state, offsets_df, {"year": year_effects, "genres": genre_effects}
