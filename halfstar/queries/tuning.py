"""Tune the additive models and evaluate them on held-out ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from halfstar.models import trials, tuning
from halfstar.models.bootstrap import rmse_intervals
from halfstar.models.by_user import ByUser
from halfstar.models.effects import effect_report
from halfstar.models.fitting import compute_movie_totals
from halfstar.models.leaderboards import (
    AVERAGE_METHOD,
    FOUR_EFFECTS_METHOD,
    MOVIE_METHOD,
    MOVIE_USER_METHOD,
    TWO_EFFECTS_METHOD,
    select_best_penalties,
    fit_method,
    fit_with_test_leakage,
    fit_unregularized_user_effects,
    refit,
    evaluate_method,
)
from halfstar.operators.draw import HoldoutSpec
from halfstar.operators.splits import OUTER, Splits, split_holdout, split_ratings
from halfstar.plans import release, training
from halfstar.plans.analysis import analyze
from halfstar.plans.scoring import score_requests
from halfstar.session import create_small_dataframe, union_all
from halfstar.settings import (
    DEFAULT_SETTINGS,
    FOUR_EFFECT_PENALTIES,
    TWO_EFFECT_PENALTIES,
    build_penalty_grid,
)
from halfstar.sources.tables import (
    read_catalogue,
    read_ratings,
    read_table,
    get_table_fingerprint,
)
from halfstar.storage.scratch import resolve_output_folder, scratch_scope

SEPARATE_PENALTIES = build_penalty_grid(0, 10, 1)


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the training-mean baseline on the test set."""
    return _evaluate_unregularized_method(
        AVERAGE_METHOD, _build_splits(spark, data_dir)
    )


def movie_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the mean plus unregularized movie effects on the test set."""
    return _evaluate_unregularized_method(MOVIE_METHOD, _build_splits(spark, data_dir))


def movie_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate unregularized movie and user effects on the test set, with and without leakage."""
    splits = _build_splits(spark, data_dir)
    models = {
        "train": fit_method(MOVIE_USER_METHOD, splits.train),
        "test": fit_with_test_leakage(splits.train, splits.test),
    }
    return union_all(
        evaluate_method(MOVIE_USER_METHOD, model, splits.test).select(
            lit(fit_on).alias("fit_on"), "*"
        )
        for fit_on, model in models.items()
    )


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unregularized user effects on the training set and, with leakage, the test set."""
    splits = _build_splits(spark, data_dir)
    movie_totals = compute_movie_totals(splits.train)
    return union_all(
        effect_report(fit_unregularized_user_effects(df, movie_totals), "user").select(
            lit(fit_on).alias("fit_on"), "*"
        )
        for fit_on, df in (("train", splits.train), ("test", splits.test))
    )


@scratch_scope()
def sweep_two_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-effect model's test RMSE for 41 penalties and flag the best."""
    splits = _build_splits(spark, data_dir)
    return tuning.sweep(splits.train, splits.test, None, TWO_EFFECT_PENALTIES).as_table(
        spark
    )


@scratch_scope()
def sweep_four_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-effect model's test RMSE for 21 penalties and flag the best."""
    splits = _build_splits(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    return tuning.sweep(
        splits.train, splits.test, catalogue, FOUR_EFFECT_PENALTIES
    ).as_table(spark)


@scratch_scope()
def sweep_separate_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the movie and user penalties independently with a two-dimensional grid search."""
    splits = _build_splits(spark, data_dir)
    return tuning.sweep_penalty_pairs(splits.train, splits.test, SEPARATE_PENALTIES)


@scratch_scope()
def refine_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search between the grid points for the two-effect model's best penalty."""
    splits = _build_splits(spark, data_dir)
    bounds = min(TWO_EFFECT_PENALTIES), max(TWO_EFFECT_PENALTIES)
    best = tuning.refine_penalty(splits.train, splits.test, *bounds)
    return create_small_dataframe(spark, [best], "lam double, rmse double")


@scratch_scope()
def kfold_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two-effect model's penalty by five-fold cross-validation."""
    return trials.cross_validate(read_ratings(spark, data_dir), TWO_EFFECT_PENALTIES)


def yearly_refit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the two-effect model, refitting it at the start of each year."""
    return trials.yearly_backtest(read_ratings(spark, data_dir))


@scratch_scope()
def tuning_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit five models, tune two of them and write their test set leaderboard."""
    splits = _build_splits(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    return training.tune_models(
        splits, catalogue, resolve_output_folder(spark, output_dir)
    )


def best_lambda(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the best penalty and its test RMSE for each tuned model."""
    leaderboard = tuning_leaderboard(spark, data_dir, output_dir)
    return leaderboard.filter(
        col("method").isin(TWO_EFFECTS_METHOD, FOUR_EFFECTS_METHOD)
    ).drop("fit_on")


@scratch_scope()
def train_final_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the four-effect model, refit it on the development set and save it."""
    folder = resolve_output_folder(spark, output_dir)
    training.train_final_model(
        _build_splits(spark, data_dir), read_catalogue(spark, data_dir), folder
    )
    return training.read_model(spark, folder).as_table()


@scratch_scope()
def score_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the final model, then score the validation set with the saved model."""
    splits = _build_splits(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    training.train_final_model(splits, read_catalogue(spark, data_dir), folder)
    return training.score_validation(splits.validation, folder)


@scratch_scope()
def score_from_stored_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the final model, then score every request with the saved model."""
    catalogue = read_catalogue(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    training.train_final_model(_build_splits(spark, data_dir), catalogue, folder)
    requests = read_table(spark, data_dir, "score_requests")
    return score_requests(
        f"{folder}/{training.MODEL_FOLDER}", requests, catalogue, folder
    )


@scratch_scope()
def retrain_and_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the final model, retune after applying the feed and updates, and keep the better one."""
    folder = resolve_output_folder(spark, output_dir)
    training.train_final_model(
        _build_splits(spark, data_dir), read_catalogue(spark, data_dir), folder
    )
    tables = (read_table(spark, data_dir, name) for name in release.INPUT_TABLES)
    return release.retrain_and_release(*tables, folder)


def final_mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the development-mean baseline on the validation set; no test set or tuning needed."""
    holdout = split_holdout(read_ratings(spark, data_dir), HoldoutSpec(OUTER))
    return evaluate_method(
        AVERAGE_METHOD, fit_method(AVERAGE_METHOD, holdout.rest.rows), holdout.warm
    )


def final_two_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and refit only the two-effect model, and evaluate it on the validation set."""
    return _evaluate_tuned_method(
        TWO_EFFECTS_METHOD, _build_splits(spark, data_dir), None, TWO_EFFECT_PENALTIES
    )


def final_four_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and refit only the four-effect model, and evaluate it on the validation set."""
    splits = _build_splits(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    return _evaluate_tuned_method(
        FOUR_EFFECTS_METHOD, splits, catalogue, FOUR_EFFECT_PENALTIES
    )


@scratch_scope()
def final_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the mean baseline and both tuned models, and record which meet the target RMSE."""
    splits = _build_splits(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    by_user = ByUser.of(splits)
    folder = resolve_output_folder(spark, output_dir)
    penalties = select_best_penalties(splits, catalogue, DEFAULT_SETTINGS, by_user)
    return training.validate_models(
        splits, catalogue, penalties, folder, by_user=by_user
    )


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each final model's validation RMSE.

    The interval shows whether meeting the target could be due to sampling noise.
    """
    splits = _build_splits(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    by_user = ByUser.of(splits)
    penalties = select_best_penalties(splits, catalogue, DEFAULT_SETTINGS, by_user)
    final_models = refit(splits.development, catalogue, penalties, by_user)
    return rmse_intervals(final_models, splits.validation)


def archives_to_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis on the zip archives, resuming an interrupted run in the same folder."""
    archives = read_table(spark, data_dir, "rating_archives")
    fingerprint = get_table_fingerprint(spark, data_dir, "rating_archives")
    return analyze(
        archives, resolve_output_folder(spark, output_dir), stamp=fingerprint
    )


def _build_splits(spark: SparkSession, data_dir: str) -> Splits:
    return split_ratings(read_ratings(spark, data_dir))


def _evaluate_unregularized_method(method: str, splits: Splits) -> DataFrame:
    return evaluate_method(method, fit_method(method, splits.train), splits.test)


def _evaluate_tuned_method(
    method: str,
    splits: Splits,
    catalogue: DataFrame | None,
    penalties: tuple[float, ...],
) -> DataFrame:
    best_penalty = tuning.sweep(splits.train, splits.test, catalogue, penalties).best
    model = fit_method(method, splits.development, catalogue, best_penalty)
    return evaluate_method(method, model, splits.validation)
