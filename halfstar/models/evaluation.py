"""Error breakdowns and residual diagnostics for a fitted additive model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    stack,
    struct,
)

from halfstar.functions.aggregates import rmse, rmse_of_scored, regularized_mean
from halfstar.functions.numbers import double, floor_to_power, snap_to_zero
from halfstar.models.effects import EffectsModel
from halfstar.models.fitting import MovieTotals, fit_grid
from halfstar.operators.enrich import filter_valid_ratings, select_model_columns
from halfstar.operators.histogram import compute_histogram
from halfstar.operators.lookup import attach
from halfstar.settings import DEFAULT_PENALTY

EFFECT_BINS = 10


def movie_effect_histogram(
    movie_totals: MovieTotals, bins: int = EFFECT_BINS
) -> DataFrame:
    """Return a histogram of the unregularized movie effects."""
    return compute_histogram(
        movie_totals.effects(0.0).rows, snap_to_zero(col("b_movie")), bins, "n_movies"
    )


def error_by_model_size(model: EffectsModel, holdout: DataFrame) -> DataFrame:
    """Compute RMSE and unscored row counts for the global mean and after adding each effect."""

    def error_metrics(n_effects: int) -> Column:
        error = col("rating") - model.prediction(n_effects)
        return struct(
            lit(n_effects).alias("n_effects"),
            count("*").alias("n"),
            count_if(error.isNull()).alias("n_unscored"),
            rmse(error).alias("rmse"),
            rmse_of_scored(error).alias("rmse_scored"),
        )

    metrics = array(*map(error_metrics, range(len(model.tables) + 1)))
    return (
        model.look_up(filter_valid_ratings(holdout))
        .agg(metrics.alias("sizes"))
        .select(inline("sizes"))
    )


def error_by_support(
    ratings: DataFrame, holdout: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compare unregularized and regularized RMSE by movie and user support.

    Support is the number of training ratings, bucketed by power of ten.
    """
    grid = fit_grid(ratings, None, [0.0, penalty])
    support_by_side = stack(lit(2), lit("movie"), "n_movie", lit("user"), "n_user")
    return (
        grid.look_up(filter_valid_ratings(holdout))
        .dropna(subset=["n_movie", "n_user"])
        .select("*", support_by_side.alias("side", "support"))
        .groupBy("side", floor_to_power(col("support"), 10).alias("band"))
        .agg(
            count("*").alias("n"),
            rmse(col("rating") - grid.prediction(0, 2)).alias("rmse_plain"),
            rmse(col("rating") - grid.prediction(1, 2)).alias("rmse_shrunk"),
        )
    )


def genres_affinity(model: EffectsModel, ratings: DataFrame) -> DataFrame:
    """Compute a four-effect model's regularized mean residual per user and genre combination."""
    movie_part = expr("b_movie + b_year + b_genres AS movie_part")
    movies = model.movie_terms(keep=["genres"]).select("movie_id", "genres", movie_part)
    residual = col("rating") - double(model.mean) - col("movie_part") - col("b_user")
    affinity = regularized_mean(residual, model.penalty)
    # Join users last so the groupBy can reuse that join's shuffle.
    return (
        attach(
            select_model_columns(ratings),
            {"movie_id": movies, "user_id": model.tables["user"]},
        )
        .groupBy("user_id", "genres")
        .agg(count("*").alias("n"), snap_to_zero(affinity).alias("affinity"))
    )
