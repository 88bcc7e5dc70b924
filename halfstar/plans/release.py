"""Retrain on updated data and promote the new model only if it outperforms the stored one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.functions.aggregates import rmse
from halfstar.models.by_user import ByUser
from halfstar.models.effects import EffectsModel
from halfstar.models.leaderboards import (
    N_EFFECTS_BY_METHOD,
    TWO_EFFECTS_METHOD,
    fit_method,
    compute_tuning_curves,
)
from halfstar.models.tuning import Curve, argmin_error
from halfstar.operators.splits import split_ratings
from halfstar.operators.upsert import RATING_KEY_COLUMNS, upsert_movies, upsert_ratings
from halfstar.plans.training import CURVE_TABLES, MODEL_FOLDER, read_model
from halfstar.session import run_concurrently, create_small_dataframe
from halfstar.settings import DEFAULT_SETTINGS, Settings
from halfstar.storage.published import publish, publish_all
from halfstar.storage.scratch import materialize, scratch_scope

INPUT_TABLES = ("ratings", "rating_feed", "movies", "movie_updates")
RELEASE_FOLDER = "release"
COMPARISON_TABLE = f"{RELEASE_FOLDER}/comparison"
COMPARISON_SCHEMA = "model string, n_effects int, lam double, n_train long, n long, rmse double, in_use boolean"


@scratch_scope()
def retrain_and_release(
    ratings: DataFrame,
    feed: DataFrame,
    movies: DataFrame,
    updates: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune and refit on the updated tables, and compare the best model with the stored one.

    The model in ``output_dir`` may have been trained on any existing rating. To avoid leakage, both
    models are evaluated only on user-movie pairs that the feed inserted and that fall in the new
    validation split. The retrained model is promoted only if its RMSE on those pairs is lower.
    Both tuning curves are published before promotion and the comparison after it. An interrupted
    run always leaves a complete model active.
    """
    spark = ratings.sparkSession
    stored_model = read_model(spark, output_dir)
    merged_ratings, catalogue = run_concurrently(
        spark,
        lambda: materialize(upsert_ratings(ratings, feed)).rows,
        lambda: materialize(upsert_movies(movies, updates)).rows,
    )
    splits = split_ratings(merged_ratings, settings.seed, settings.holdout_share)
    by_user = ByUser.of(splits)
    curves = compute_tuning_curves(splits, catalogue, settings, by_user)
    method = _select_best_method(curves)
    inserted = merged_ratings.filter(col("status") == "inserted")
    tables = {
        CURVE_TABLES[name]: curve.as_table(spark) for name, curve in curves.items()
    }
    retrained_model, holdout, _ = run_concurrently(
        spark,
        lambda: fit_method(
            method, splits.development, catalogue, curves[method].best, by_user
        ),
        lambda: materialize(
            splits.validation.join(inserted, [*RATING_KEY_COLUMNS], "left_semi")
        ),
        lambda: publish_all(tables, f"{output_dir}/{RELEASE_FOLDER}"),
    )

    def compute_rmse(model: EffectsModel) -> float | None:
        scored = model.narrowed_to(holdout.rows).predict_with_fallback(
            holdout.rows, catalogue
        )
        return scored.agg(rmse(col("rating") - col("pred"))).first()[0]

    errors = run_concurrently(
        spark, lambda: compute_rmse(stored_model), lambda: compute_rmse(retrained_model)
    )
    should_promote = argmin_error(dict(enumerate(errors))) == 1
    if should_promote:
        retrained_model.save(f"{output_dir}/{MODEL_FOLDER}")
    rows = [
        (
            "stored",
            *_describe_model(stored_model),
            holdout.n_rows,
            errors[0],
            not should_promote,
        ),
        (
            "retrained",
            *_describe_model(retrained_model),
            holdout.n_rows,
            errors[1],
            should_promote,
        ),
    ]
    return publish(
        create_small_dataframe(spark, rows, COMPARISON_SCHEMA),
        f"{output_dir}/{COMPARISON_TABLE}",
    )


def _select_best_method(curves: dict[str, Curve]) -> str:
    """Return the method with the lowest test error, or the simpler one if tied or unscored."""
    best = argmin_error(
        {(N_EFFECTS_BY_METHOD[m], m): c.errors.get(c.best) for m, c in curves.items()}
    )
    return best[1] if best else TWO_EFFECTS_METHOD


def _describe_model(model: EffectsModel) -> tuple:
    return None if model.penalty is None else len(model.tables), model.penalty, model.n
