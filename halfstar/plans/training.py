"""Tune the models, refit and save the final model, and evaluate it on the validation set."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.by_user import ByUser
from halfstar.models.effects import EffectsModel
from halfstar.models.evaluation import movie_effect_histogram
from halfstar.models.fitting import fit_effects
from halfstar.models.leaderboards import (
    FOUR_EFFECTS_METHOD,
    TWO_EFFECTS_METHOD,
    refit,
    tune,
)
from halfstar.models.tuning import sweep
from halfstar.operators.splits import Splits
from halfstar.session import run_concurrently, create_small_dataframe
from halfstar.settings import DEFAULT_SETTINGS, Settings
from halfstar.storage.published import publish, publish_all, read_published
from halfstar.storage.scratch import scratch_scope

MODEL_FOLDER = "model"
CHOSEN_PENALTIES_TABLE = "tuning/chosen_penalties"
TUNING_LEADERBOARD_TABLE = "tuning/leaderboard"
CURVE_TABLES = {
    TWO_EFFECTS_METHOD: "tuning/two_effect_curve",
    FOUR_EFFECTS_METHOD: "tuning/four_effect_curve",
}
FINAL_LEADERBOARD_TABLE = "final_leaderboard"
PREDICTIONS_TABLE = "validation_predictions"


@scratch_scope()
def tune_models(
    splits: Splits,
    catalogue: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the test-set leaderboard of all methods, both tuning curves and best penalties."""
    spark = catalogue.sparkSession
    tuning = tune(splits, catalogue, settings)
    penalties_df = create_small_dataframe(
        spark, tuning.penalties.items(), "method string, lam double"
    )
    tables = {
        TUNING_LEADERBOARD_TABLE: tuning.leaderboard(spark),
        CHOSEN_PENALTIES_TABLE: penalties_df,
        **{
            CURVE_TABLES[method]: curve.as_table(spark)
            for method, curve in tuning.curves.items()
        },
        "tuning/movie_effect_histogram": movie_effect_histogram(tuning.movies),
    }
    return publish_all(tables, output_dir)[TUNING_LEADERBOARD_TABLE]


def read_chosen_penalties(
    spark: SparkSession, output_dir: str
) -> dict[str, float | None]:
    """Read the penalty that ``tune_models`` selected for each tuned method."""
    penalties = dict(
        read_published(spark, f"{output_dir}/{CHOSEN_PENALTIES_TABLE}").collect()
    )
    return {
        method: penalties[method]
        for method in (TWO_EFFECTS_METHOD, FOUR_EFFECTS_METHOD)
    }


@scratch_scope()
def validate_models(
    splits: Splits,
    catalogue: DataFrame,
    penalties: dict[str, float | None],
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    by_user: ByUser | None = None,
) -> DataFrame:
    """Refit the tuned methods, publish their validation errors and save the four-effect model."""
    final_models = refit(splits.development, catalogue, penalties, by_user)
    leaderboard = final_models.leaderboard(splits.validation, settings.target_rmse)
    published_leaderboard, _ = run_concurrently(
        catalogue.sparkSession,
        lambda: publish(leaderboard, f"{output_dir}/{FINAL_LEADERBOARD_TABLE}"),
        lambda: final_models.grid.at(penalties[FOUR_EFFECTS_METHOD]).save(
            f"{output_dir}/{MODEL_FOLDER}"
        ),
    )
    return published_leaderboard


@scratch_scope()
def train_final_model(
    splits: Splits,
    catalogue: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Tune only the four-effect model, refit it on the development set and save it."""
    by_user = ByUser.of(splits)
    penalties = settings.four_effect_penalties
    best_penalty = sweep(splits.train, splits.test, catalogue, penalties, by_user).best
    model = fit_effects(splits.development, catalogue, best_penalty, by_user)
    model.save(f"{output_dir}/{MODEL_FOLDER}")


def read_model(spark: SparkSession, output_dir: str) -> EffectsModel:
    """Load the latest model saved under ``output_dir``."""
    return EffectsModel.load(spark, f"{output_dir}/{MODEL_FOLDER}")


def score_validation(validation: DataFrame, output_dir: str) -> DataFrame:
    """Publish the stored model's validation predictions alongside the actual ratings."""
    model = read_model(validation.sparkSession, output_dir)
    predictions = model.predict(validation.select("user_id", "movie_id", "rating"))
    return publish(predictions, f"{output_dir}/{PREDICTIONS_TABLE}")
