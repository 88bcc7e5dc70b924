"""Tests that compare queries on small synthetic datasets with hand-calculated results."""

import hashlib
from datetime import date
from math import sqrt

import pytest

from halfstar.models.tuning import sweep_penalty_pairs
from halfstar.operators.splits import Splits
from halfstar.queries import effects, explore, splits, tuning
from tests import made_up
from tests.compare import assert_same_rows

SECONDS_PER_DAY = 86_400
# The global mean is 3. At penalty 5, the effects are 2/7 for movie 1 and 1/7 for user 1, negated
# for movie 2 and user 2. Without regularization, they are 1 and 1/2 and fit every rating exactly.
RATING_GRID = [(1, 1, 4.5, 0), (2, 1, 3.5, 0), (1, 2, 2.5, 0), (2, 2, 1.5, 0)]
# Movie 1's residuals sum to 10/7. Its year effect is a seventh of that, and its genres effect is
# a seventh of the remaining 50/49.
MOVIES = [(1, "Good (2000)", "A"), (2, "Undated", None), (3, "Unrated (2000)", "B")]
B_MOVIE = 2 / 7
B_USER = 1 / 7
B_YEAR = 10 / 49
B_GENRES = 50 / 343
TOTAL_MOVIE_EFFECT = B_MOVIE + B_YEAR + B_GENRES


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, made_up.write_tables(tmp_path, **tables)
    )


def make_events(*rows: tuple) -> list[tuple]:
    return [(*row, 0, made_up.START) for row in rows]


def test_cross_validation_uses_out_of_fold_predictions(run):
    def get_folds(user: int) -> set[int]:
        digests = (
            hashlib.md5(f"1:fold|{user}|{movie}".encode()).hexdigest()
            for movie in (1, 2)
        )
        return {int(digest[:8], 16) % 5 for digest in digests}

    first_user = next(
        user for user in range(99) if len(get_folds(user) | get_folds(user + 1)) == 4
    )
    ratings = [(first_user + user - 1, *rest) for user, *rest in RATING_GRID]
    curve = (
        run(tuning.kfold_lambda_sweep, ratings=ratings)
        .filter("lam IN (0, 1)")
        .drop("is_best")
    )
    # At penalty 0, 4.5 is predicted as 3.5 + (2.5 - 2), and all other rows are also off by 1/2.
    # At penalty 1, it is predicted as 5/2 + 1/2 + 1/6, and 3.5 as 17/6 + 5/6 - 7/18.
    regularized_rmse = sqrt(((4 / 3) ** 2 + (2 / 9) ** 2) / 2)
    assert_same_rows(curve, [(0.0, 4, 0, 0.5), (1.0, 4, 0, regularized_rmse)])


def test_movie_and_user_penalties_regularize_their_own_effects(spark):
    train, test = (
        made_up.table(spark, "ratings", rows)
        for rows in (RATING_GRID, [(1, 1, 4.25, 0)])
    )
    errors = {(0.0, 0.0): 0.25, (0.0, 2.0): 0.0, (2.0, 0.0): 0.25, (2.0, 2.0): 0.5}
    expected = [(*pair, error, error == 0) for pair, error in errors.items()]
    assert_same_rows(sweep_penalty_pairs(train, test, [0.0, 2.0]), expected)


def test_fitting_user_effects_on_test_set_underestimates_rmse(spark, run, monkeypatch):
    test_rows = [(1, 1, 3.0, 0), (1, 2, 2.0, 0)]
    train, test = (
        made_up.table(spark, "ratings", rows) for rows in (RATING_GRID, test_rows)
    )
    monkeypatch.setattr(
        tuning, "split_ratings", lambda _: Splits(train, test, None, None, None)
    )
    expected = [("train", 1, 2, 0.5), ("train", 2, 2, -0.5), ("test", 1, 2, -0.5)]
    assert_same_rows(run(tuning.user_effect), expected)
    errors = run(tuning.movie_user_model).select("fit_on", "rmse")
    assert_same_rows(errors, [("train", sqrt((1.5**2 + 0.5**2) / 2)), ("test", 0.5)])


def test_errors_are_binned_by_training_row_count(run):
    # Five copies of the grid give each movie and user ten rows; user 3 and movie 3 have one.
    feed = make_events(
        (1, 1, 1, 4.0), (1, 1, 1, 4.0), (2, 3, 1, 3.0), (3, 9, 1, 1.0), (4, 1, 1, None)
    )
    actual = run(
        effects.error_by_support,
        ratings=RATING_GRID * 5 + [(3, 3, 3.0, 0)],
        rating_feed=feed,
    )
    assert_same_rows(
        actual,
        [
            ("user", 10, 1, 0.5, 0.0),
            ("user", 1, 1, 1.0, 2 / 3),
            ("movie", 10, 2, sqrt(1.25 / 2), sqrt(2 / 9)),
        ],
    )


def test_cold_start_predictions_fall_back_to_known_effects(run):
    requests = [(1, 1, 1), (2, None, 1), (3, 1, 3), (4, 9, 99)]
    assert_same_rows(
        run(
            effects.cold_start_predictions,
            ratings=RATING_GRID,
            movies=MOVIES,
            score_requests=requests,
        ),
        [
            (1, "known", 3 + TOTAL_MOVIE_EFFECT + B_USER),
            (2, "new_user", 3 + TOTAL_MOVIE_EFFECT),
            (3, "new_movie", 3 + B_YEAR + B_USER),
            (4, "new_both", 3 - B_YEAR - B_GENRES),
        ],
    )


def test_affinity_is_regularized_residual_after_all_four_effects(run):
    high_affinity = (1.5 - TOTAL_MOVIE_EFFECT - B_USER) / 6
    low_affinity = (0.5 - TOTAL_MOVIE_EFFECT + B_USER) / 6
    expected = [
        (1, "A", 1, high_affinity),
        (2, "A", 1, low_affinity),
        (1, None, 1, -low_affinity),
        (2, None, 1, -high_affinity),
    ]
    assert_same_rows(
        run(effects.user_genres_affinity, ratings=RATING_GRID, movies=MOVIES), expected
    )


def test_audit_counts_each_data_quality_issue(run):
    ratings = [(1, 1, None, None)] * 3 + [
        (1, 1, 0.0, None),
        (2, 7, 5.5, 1),
        (3, 2, 5.0, 1),
    ]
    movies = [
        (1, "Twin (1999)", ""),
        (2, "Twin (1999)", None),
        (3, None, "A"),
        (4, None, " "),
    ]
    assert dict(
        run(explore.input_quality_audit, ratings=ratings, movies=movies).collect()
    ) == {
        "no_rating": 3,
        "off_scale": 2,
        "no_time": 4,
        "copies": 2,
        "repeated_pairs": 3,
        "unlisted_movie": 1,
        "no_year": 2,
        "no_genres": 2,
        "shared_title": 2,
        "never_rated": 2,
    }


def test_peak_day_breaks_ties_by_earliest_date(run):
    timestamps = [
        2 * SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY + 1,
        SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY - 1,
        0,
        None,
        None,
        None,
    ]
    ratings = [(1, 1, None, ts) for ts in timestamps] + [
        (1, 7, 3.0, -1),
        (1, 2, 3.0, None),
    ]
    assert_same_rows(
        run(explore.peak_day_per_movie, ratings=ratings, movies=MOVIES),
        [
            (1, "Good (2000)", date(1970, 1, 2), 2, 5),
            (7, None, date(1969, 12, 31), 1, 1),
        ],
    )


def test_user_counts_as_new_in_month_of_first_valid_rating(run):
    january = [(1, 1, 2.0, 0), (1, 2, 3.0, 31 * SECONDS_PER_DAY - 1), (2, 1, None, 0)]
    february = [
        (1, 3, 5.0, 31 * SECONDS_PER_DAY),
        (2, 1, 4.0, 31 * SECONDS_PER_DAY),
        (3, 1, 1.0, None),
    ]
    assert_same_rows(
        run(explore.rating_habits_by_month, ratings=january + february),
        [(date(1970, 1, 1), 2, 2.5, 1, 1), (date(1970, 2, 1), 2, 4.5, 2, 1)],
    )


def test_popularity_bins_weight_movies_equally(run):
    ratings_by_movie = {1: [5.0, None], 2: [1.0, 3.0], 3: [4.0, 4.0, 4.0], 4: [1.0] * 4}
    ratings = [
        (1, movie, rating, 0)
        for movie, values in ratings_by_movie.items()
        for rating in values
    ]
    assert_same_rows(
        run(explore.popularity_vs_rating, ratings=ratings),
        [(1, 1, 1, 5.0, None), (2, 2, 5, 3.0, sqrt(2)), (4, 1, 4, 1.0, None)],
    )


def test_feed_rows_are_classified_as_warm_or_cold_start(run):
    warm = [(1, 1, 2, None)] * 2
    cold = [(2, 9, 1, 1.0), (3, 1, 9, 1.0), (4, 9, 9, 1.0)]
    tables = {
        "ratings": [(1, 1, None, 0), (2, 2, 3.0, 0)] * 2,
        "rating_feed": make_events(*warm, *cold),
    }
    assert_same_rows(run(splits.warm_rows, **tables), [(*row, 0) for row in warm])
    cold_with_reasons = zip(cold, ["new_user", "new_movie", "new_both"], strict=True)
    assert_same_rows(
        run(splits.cold_rows, **tables),
        [(*row, 0, reason) for row, reason in cold_with_reasons],
    )
