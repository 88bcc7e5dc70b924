"""Tests for the additive model: fitting, tuning, evaluation, persistence and recommendations."""

import math
import os
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from halfstar.models import leaderboards
from halfstar.models.backfit import backfit
from halfstar.models.bootstrap import rmse_intervals
from halfstar.models.effects import EffectsModel
from halfstar.models.evaluation import error_by_model_size
from halfstar.models.fitting import fit_effects, fit_grid
from halfstar.models.joint import ConvergenceError, fit_jointly
from halfstar.models.recommend import recommend
from halfstar.models.tuning import argmin_error, refine_penalty
from halfstar.operators.enrich import select_model_columns, with_release_year
from halfstar.operators.splits import split_ratings
from halfstar.queries import effects, effects_sql, tuning, tuning_sql
from halfstar.sources.tables import read_ratings, read_ratings_and_catalogue
from halfstar.storage.published import read_published
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.made_up import table, write_tables

MOVIES = [
    (10, "Alpha (1995)", "Comedy"),
    (20, "Beta: Part II (1995)", "Action|Drama"),
    (30, "Gamma (Le Gamma) (2001)", "Comedy"),
    (40, "Delta (2003)", "Horror"),
]
TRAIN_RATINGS = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (2, 10, 4.0),
    (2, 30, 2.0),
    (3, 20, 3.0),
    (3, 30, 1.0),
]
WARM_START_RATINGS = [(1, 30, 2.0), (2, 20, 3.5), (3, 10, 4.0)]
COLD_START_RATINGS = [(4, 10, 3.0), (1, 40, 4.5)]
PENALTIES = {
    leaderboards.TWO_EFFECTS_METHOD: 1.0,
    leaderboards.FOUR_EFFECTS_METHOD: 2.0,
}


def make_ratings(spark, rows):
    return table(spark, "ratings", [(*row, None) for row in rows])


@pytest.fixture(scope="module")
def catalogue(spark):
    return with_release_year(table(spark, "movies", MOVIES))


@pytest.fixture(scope="module")
def model(spark, catalogue):
    return fit_effects(make_ratings(spark, TRAIN_RATINGS), catalogue, penalty=2.0)


def test_effects_match_worked_example(model):
    expected = {
        "mean": {None: 3.0},
        "movie": {"10": 0.75, "20": 0.0, "30": -0.75},
        "user": {"1": 0.3125, "2": 0.0, "3": -0.3125},
        "year": {"1995": 0.197917, "2001": -0.296875},
        "genres": {"Comedy": 0.032986, "Action|Drama": -0.098958},
    }
    rows = [(term, *pair) for term, pairs in expected.items() for pair in pairs.items()]
    assert_same_rows(model.as_table().select("term", "term_key", "effect"), rows, 1e-6)


def test_rmse_and_unscored_row_count_match_worked_example(spark, model):
    warm_errors = error_by_model_size(
        model, make_ratings(spark, WARM_START_RATINGS)
    ).select("n_effects", "rmse")
    assert_same_rows(
        warm_errors, enumerate([0.866025, 0.353553, 0.542467, 0.313439, 0.346391]), 1e-6
    )
    mixed_errors = error_by_model_size(
        model, make_ratings(spark, WARM_START_RATINGS + COLD_START_RATINGS)
    ).where("n_effects = 2")
    assert_same_rows(mixed_errors, [(2, 5, 2, None, 0.542467)], 1e-6)


def test_grid_fit_matches_individual_fit(spark, catalogue, model):
    grid = fit_grid(
        make_ratings(spark, TRAIN_RATINGS), catalogue, [0.0, 0.5, 1.0, 2.0, 4.0, 8.0]
    )
    assert_same_rows(
        grid.only([8.0, 2.0]).at(2.0).as_table(), model.as_table().collect()
    )


def test_one_backfit_pass_matches_single_pass_model(spark, catalogue, model):
    result = backfit(
        make_ratings(spark, TRAIN_RATINGS), catalogue, penalty=2.0, passes=1
    )
    assert_same_rows(result.model.as_table(), model.as_table().collect())


def test_untrained_model_does_not_overwrite_saved_model(
    spark, catalogue, model, output_dir
):
    model.save(output_dir)
    with pytest.raises(ValueError, match="too few ratings"):
        fit_effects(make_ratings(spark, []), catalogue).save(output_dir)
    assert_same_rows(
        EffectsModel.load(spark, output_dir).as_table(), model.as_table().collect()
    )


def test_final_leaderboard_raises_on_unscored_rows(spark, catalogue):
    final_models = leaderboards.refit(
        make_ratings(spark, TRAIN_RATINGS), catalogue, PENALTIES
    )
    with pytest.raises(ValueError, match="no prediction"):
        final_models.leaderboard(
            make_ratings(spark, WARM_START_RATINGS + COLD_START_RATINGS),
            target_rmse=1.0,
        )


def test_argmin_error_breaks_ties_by_smallest_penalty_and_ignores_nulls():
    assert argmin_error({0.0: None, 2.0: 1.0, 1.0: 1.0 + 1e-13}) == 1.0
    assert argmin_error({0.0: None}) is None


def test_refined_penalty_is_at_least_as_good_as_fine_grid_search(spark, sample_dir):
    splits = split_ratings(read_ratings(spark, sample_dir))
    train = splits.train.toPandas()
    test = splits.test.toPandas()

    def compute_rmse(penalty: float) -> float:
        train_residuals = train.rating - train.rating.mean()
        test_residuals = test.rating - train.rating.mean()
        for key in ("movie_id", "user_id"):
            groups = train_residuals.groupby(train[key])
            effect = groups.sum() / (groups.size() + penalty)
            train_residuals = train_residuals - train[key].map(effect)
            test_residuals = test_residuals - test[key].map(effect)
        return math.sqrt((test_residuals**2).mean())

    [(penalty, error)] = tuning.refine_lambda(spark, sample_dir).collect()
    assert error == pytest.approx(compute_rmse(penalty), abs=1e-12)
    assert error <= min(map(compute_rmse, np.linspace(0, 10, 401))) + 1e-9
    assert refine_penalty(splits.train, splits.test, 30, 40)[0] == pytest.approx(30)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_joint_fit_matches_closed_form_ridge_solution(
    spark, request, folder, output_dir
):
    data_dir = request.getfixturevalue(folder)
    ratings_pdf = select_model_columns(read_ratings(spark, data_dir)).toPandas()
    ids = ratings_pdf[["movie_id", "user_id"]].astype(str)
    design = pd.get_dummies(ids, ["movie", "user"], dtype=float)
    x = design.to_numpy()
    mean = ratings_pdf.rating.mean()
    exact_effects = np.linalg.solve(
        x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (ratings_pdf.rating - mean)
    )
    expected = dict(
        zip(design.columns, zip(x.sum(axis=0), exact_effects, strict=True), strict=True)
    )

    actual = effects.joint_movie_user_effects(spark, data_dir, output_dir).collect()
    report = read_published(spark, f"{output_dir}/convergence").first()
    assert report.converged and report.iterations < 20 and report.error_bound <= 0.0005
    assert len(actual) == len(expected)
    for row in actual:
        n, effect = expected[f"{row.term}_{row.term_id}"]
        assert row.n == n and abs(row.effect - effect) <= report.error_bound
        assert row.adjusted_mean == pytest.approx(mean + row.effect)


def test_unconverged_joint_fit_writes_report_and_raises(
    spark, sample_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(effects, "fit_jointly", partial(fit_jointly, max_iterations=1))
    with pytest.raises(ConvergenceError):
        effects.joint_movie_user_effects(spark, sample_dir, output_dir)
    report = read_published(spark, f"{output_dir}/{effects.CONVERGENCE_TABLE}").first()
    assert (report.iterations, report.converged) == (1, False)
    assert os.listdir(output_dir) == [effects.CONVERGENCE_TABLE]


def test_bootstrap_intervals_match_normal_approximation(spark, odd_dir):
    ratings, catalogue = read_ratings_and_catalogue(spark, odd_dir)
    final_models = leaderboards.refit(ratings, catalogue, PENALTIES)
    intervals = rmse_intervals(final_models, ratings).collect()
    assert_same_rows(rmse_intervals(final_models, ratings.repartition(3)), intervals)
    ratings_with_effects = final_models.grid.look_up(select_model_columns(ratings))
    for row in intervals:
        errors = col("rating") - final_models.prediction(row.method)
        squared_errors = ratings_with_effects.select(errors).toPandas().to_numpy() ** 2
        se = squared_errors.std(ddof=1) / (2 * row.rmse * math.sqrt(row.n))
        assert (row.n, row.rmse) == (
            len(squared_errors),
            pytest.approx(math.sqrt(squared_errors.mean())),
        )
        assert abs(row.ci_low - (row.rmse - 1.96 * se)) <= 0.75 * se
        assert abs(row.ci_high - (row.rmse + 1.96 * se)) <= 0.75 * se


def test_bootstrap_intervals_contain_final_rmse(spark, sample_dir):
    intervals = tuning.rmse_bootstrap_interval(spark, sample_dir).collect()
    with connect_duckdb(sample_dir) as conn:
        expected = (
            conn.sql(tuning_sql.FINAL_LEADERBOARD).select("method, n, rmse").fetchall()
        )
    assert_same_rows([row[:3] for row in intervals], expected)
    assert all(row.ci_low < row.rmse < row.ci_high for row in intervals)


def test_recommendations_are_exact_when_users_exhaust_top_candidates(spark, odd_dir):
    ratings, catalogue = read_ratings_and_catalogue(spark, odd_dir)
    recommendations = recommend(
        fit_effects(ratings, catalogue), ratings, catalogue, head_length=12
    )
    assert_matches_sql(recommendations, effects_sql.RECOMMEND_TOP_MOVIES, odd_dir)
