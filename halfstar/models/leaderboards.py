"""Compare the additive models: first on the test set, then once on the validation set."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, var_pop

from halfstar.functions.aggregates import rmse
from halfstar.functions.numbers import double
from halfstar.models.by_user import ByUser
from halfstar.models.effects import EffectsModel
from halfstar.models.fitting import (
    EffectsGrid,
    MovieTotals,
    fit_effects,
    fit_grid,
    fit_users,
    compute_movie_totals,
)
from halfstar.models.tuning import Curve, TuningSet, compute_error_curves
from halfstar.operators.enrich import select_model_columns
from halfstar.operators.explore import compute_global_mean
from halfstar.operators.lookup import attach
from halfstar.operators.splits import Splits
from halfstar.session import run_concurrently, create_small_dataframe
from halfstar.settings import Settings

# Labels for the five methods, in order of increasing complexity.
AVERAGE_METHOD = "By Average"
MOVIE_METHOD = "By Movie Effect"
MOVIE_USER_METHOD = "By Movie & User Effect"
TWO_EFFECTS_METHOD = "Reg. Movie + User Effect"
FOUR_EFFECTS_METHOD = "Agg. Reg. Year + Genres Effect"

N_EFFECTS_BY_METHOD = {
    AVERAGE_METHOD: 0,
    MOVIE_METHOD: 1,
    MOVIE_USER_METHOD: 2,
    TWO_EFFECTS_METHOD: 2,
    FOUR_EFFECTS_METHOD: 4,
}


@dataclass(frozen=True)
class TuningResult:
    """Test errors for the unregularized methods and error curves for the two tuned methods."""

    movies: MovieTotals
    plain_errors: dict[str, float | None]
    leaked_error: float | None
    curves: dict[str, Curve]

    @property
    def penalties(self) -> dict[str, float | None]:
        """The best penalty for each tuned method."""
        return {method: curve.best for method, curve in self.curves.items()}

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        """Return each method's test RMSE. The row with ``fit_on`` 'test' shows data leakage."""
        baseline_errors = self.plain_errors
        rows = [
            (AVERAGE_METHOD, "train", None, baseline_errors[AVERAGE_METHOD]),
            (MOVIE_METHOD, "train", 0.0, baseline_errors[MOVIE_METHOD]),
            (MOVIE_USER_METHOD, "train", 0.0, baseline_errors[MOVIE_USER_METHOD]),
            (MOVIE_USER_METHOD, "test", 0.0, self.leaked_error),
            *(
                (method, "train", c.best, c.errors.get(c.best))
                for method, c in self.curves.items()
            ),
        ]
        return create_small_dataframe(
            spark, rows, "method string, fit_on string, lam double, rmse double"
        )


@dataclass(frozen=True)
class FinalModels:
    """The global mean baseline and the tuned methods, refitted with their best penalties."""

    grid: EffectsGrid
    penalties: dict[str, float | None]

    @property
    def methods(self) -> list[str]:
        """The method labels, in leaderboard order."""
        return [AVERAGE_METHOD, *self.penalties]

    def prediction(self, method: str) -> Column:
        """Return a method's prediction column for rows from ``grid.look_up``."""
        penalty_index = (
            0
            if method == AVERAGE_METHOD
            else self.grid.penalties.index(self.penalties[method])
        )
        return self.grid.prediction(penalty_index, N_EFFECTS_BY_METHOD[method])

    def leaderboard(self, validation: DataFrame, target_rmse: float) -> DataFrame:
        """Return each method's RMSE and whether it meets the target. Raises on unscored rows."""
        curves = compute_error_curves(
            self.grid, validation, *(N_EFFECTS_BY_METHOD[m] for m in self.methods)
        )
        rows = []
        for method, curve in zip(self.methods, curves, strict=True):
            penalty = self.penalties.get(method)
            error = curve.errors[
                self.grid.penalties[0] if method == AVERAGE_METHOD else penalty
            ]
            if error is None and curve.n and penalty is not None:
                raise ValueError(
                    f"{method!r} has no prediction for some validation rows"
                )
            meets_target = None if error is None else error < target_rmse
            rows.append((method, penalty, curve.n, error, meets_target))
        schema = "method string, lam double, n long, rmse double, meets_target boolean"
        return create_small_dataframe(validation.sparkSession, rows, schema)


def tune(splits: Splits, catalogue: DataFrame, settings: Settings) -> TuningResult:
    """Fit all five methods on ``train``, sharing one user effects fit, and evaluate on ``test``."""
    two_effect_penalties = settings.two_effect_penalties
    four_effect_penalties = settings.four_effect_penalties
    tuning_set = TuningSet.of(
        splits.train,
        splits.test,
        catalogue,
        len({0.0, *two_effect_penalties, *four_effect_penalties}),
    )
    curves, leaked_error = run_concurrently(
        catalogue.sparkSession,
        lambda: tuning_set.curves(
            {
                0: [0.0],
                1: [0.0],
                2: [0.0, *two_effect_penalties],
                4: four_effect_penalties,
            }
        ),
        lambda: compute_in_sample_error(
            fit_unregularized_user_effects(splits.test, tuning_set.movies)
        ),
    )
    baseline_errors = {
        m: curves[N_EFFECTS_BY_METHOD[m]].errors[0.0]
        for m in (AVERAGE_METHOD, MOVIE_METHOD, MOVIE_USER_METHOD)
    }
    tuned_curves = {
        TWO_EFFECTS_METHOD: curves[2].only(two_effect_penalties),
        FOUR_EFFECTS_METHOD: curves[4],
    }
    return TuningResult(tuning_set.movies, baseline_errors, leaked_error, tuned_curves)


def select_best_penalties(
    splits: Splits,
    catalogue: DataFrame,
    settings: Settings,
    by_user: ByUser | None = None,
) -> dict[str, float | None]:
    """Return only the penalties that ``tune`` would select."""
    curves = compute_tuning_curves(splits, catalogue, settings, by_user)
    return {method: curve.best for method, curve in curves.items()}


def compute_tuning_curves(
    splits: Splits,
    catalogue: DataFrame,
    settings: Settings,
    by_user: ByUser | None = None,
) -> dict[str, Curve]:
    """Compute only the error curves that ``tune`` would return.

    ``by_user`` must be built from the same splits, and can be reused for a refit afterwards.
    """
    two_effect_penalties = settings.two_effect_penalties
    four_effect_penalties = settings.four_effect_penalties
    tuning_set = TuningSet.of(
        splits.train,
        splits.test,
        catalogue,
        len({*two_effect_penalties, *four_effect_penalties}),
        by_user,
    )
    curves = tuning_set.curves({2: two_effect_penalties, 4: four_effect_penalties})
    return {TWO_EFFECTS_METHOD: curves[2], FOUR_EFFECTS_METHOD: curves[4]}


def refit(
    development: DataFrame,
    catalogue: DataFrame,
    penalties: dict[str, float | None],
    by_user: ByUser | None = None,
) -> FinalModels:
    """Refit the tuned methods from scratch, keeping only their penalties from tuning."""
    distinct_penalties = list(dict.fromkeys(penalties.values()))
    return FinalModels(
        fit_grid(development, catalogue, distinct_penalties, by_user).stored(),
        penalties,
    )


def fit_method(
    method: str,
    ratings: DataFrame,
    catalogue: DataFrame | None = None,
    penalty: float | None = 0.0,
    by_user: ByUser | None = None,
) -> EffectsModel:
    """Fit a single method, running only the scans it requires."""
    if method == AVERAGE_METHOD:
        n, mean = compute_global_mean(ratings).first()
        return EffectsModel(mean, n, None, {})
    if method == MOVIE_METHOD:
        movie_totals = compute_movie_totals(ratings)
        return EffectsModel(
            movie_totals.mean,
            movie_totals.n,
            penalty,
            {"movie": movie_totals.effects(penalty)},
        )
    return fit_effects(
        ratings, catalogue if method == FOUR_EFFECTS_METHOD else None, penalty, by_user
    )


def fit_with_test_leakage(train: DataFrame, test: DataFrame) -> EffectsModel:
    """Fit unregularized movie effects on ``train`` and user effects on ``test`` itself."""
    return fit_users(test, compute_movie_totals(train), [0.0]).at(0.0)


def evaluate_method(method: str, model: EffectsModel, holdout: DataFrame) -> DataFrame:
    """Return one leaderboard row. ``rmse`` is null if any of the ``n`` rows has no prediction."""
    error = col("rating") - col("pred")
    return model.predict(select_model_columns(holdout)).agg(
        lit(method).alias("method"),
        double(model.penalty).alias("lam"),
        count("*").alias("n"),
        count_if(error.isNull()).alias("n_unscored"),
        rmse(error).alias("rmse"),
    )


def fit_unregularized_user_effects(
    ratings: DataFrame, movie_totals: MovieTotals
) -> DataFrame:
    """Fit unregularized user effects on the residuals of unregularized movie effects.

    ``movie_totals`` may come from different ratings. ``spread`` is each user's in-sample mean
    squared error after applying their effect.
    """
    residual = col("rating") - double(movie_totals.mean) - col("b_movie")
    movie_effects = movie_totals.effects(0.0).select("movie_id", "b_movie")
    return (
        attach(select_model_columns(ratings), {"movie_id": movie_effects})
        .groupBy("user_id")
        .agg(
            count("*").alias("n_user"),
            avg(residual).alias("b_user"),
            var_pop(residual).alias("spread"),
        )
    )


def compute_in_sample_error(user_effects: DataFrame) -> float | None:
    """Return the optimistically biased in-sample RMSE of ``fit_unregularized_user_effects``."""
    return user_effects.agg(expr("sqrt(sum(n_user * spread) / sum(n_user))")).first()[0]
