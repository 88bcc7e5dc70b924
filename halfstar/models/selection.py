"""Hyperparameter search for the factor, neighbour and content models, scored by test error.

The models' defaults come from this search, so ratings that arrive later remain an unbiased holdout.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.functions.aggregates import rmse
from halfstar.models.content import ContentSettings, fit_content
from halfstar.models.factorization import OTHER_SIDE, FactorSettings, factorize
from halfstar.models.neighbours import NeighbourSettings, predict_from_neighbours
from halfstar.models.tuning import ERROR_DECIMALS
from halfstar.operators.enrich import select_model_columns
from halfstar.session import create_small_dataframe
from halfstar.settings import DEFAULT_PENALTY
from halfstar.storage.scratch import materialize, scratch_scope

# Candidate values for each hyperparameter. The search starts from the first value of each.
FACTOR_GRID = {
    "rank": (2, 4, 8),
    "penalty": (DEFAULT_PENALTY, 2.0, 10.0),
    "penalty_per_rating": (0.05, 0.0, 0.1),
    "bias_penalty": (DEFAULT_PENALTY, 2.0, 10.0),
}
NEIGHBOUR_GRID = {
    "gain": (1.0, 2.0, 4.0),
    "penalty": (DEFAULT_PENALTY, 2.0, 20.0),
    "damping": (0.01, 0.1),
}
CONTENT_GRID = {
    "contents": (("b_genres", "b_year"), ("b_genres", "b_year", "b_year_genres")),
    "tastes": (("b_user",), ("b_user", "b_user_genres")),
    "penalty": (DEFAULT_PENALTY, 2.0, 10.0),
}

Choice = TypeVar("Choice")


def search(
    make_settings: Callable[..., Choice],
    grid: Mapping[str, Sequence],
    objective: Callable[[Choice], float],
) -> dict[Choice, float]:
    """Run a greedy search, tuning one hyperparameter at a time, and return every trial's error."""
    best, errors = (
        make_settings(**{name: values[0] for name, values in grid.items()}),
        {},
    )
    for name, values in grid.items():
        trials = (replace(best, **{name: value}) for value in values)
        errors |= {trial: objective(trial) for trial in trials if trial not in errors}
        best = _select_best_trial(errors)
    return errors


@scratch_scope()
def compare_settings(
    train: DataFrame, test: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return one row per trial, with columns ``model``, ``settings``, ``rmse`` and ``is_best``."""
    train, test = (materialize(select_model_columns(df)).rows for df in (train, test))

    @scratch_scope()
    def compute_rmse(predict: Callable, settings: object) -> float:
        error = predict(settings).agg(rmse(col("rating") - col("pred"))).first()[0]
        return math.inf if error is None else round(error, ERROR_DECIMALS)

    def predict_with_factors(settings: FactorSettings) -> DataFrame:
        return factorize(train, settings).predict(test)

    def predict_with_content(settings: ContentSettings) -> DataFrame:
        return fit_content(train, catalogue, settings).predict(test, catalogue)

    trials = {
        "factors": search(
            FactorSettings, FACTOR_GRID, partial(compute_rmse, predict_with_factors)
        ),
        "content": search(
            ContentSettings, CONTENT_GRID, partial(compute_rmse, predict_with_content)
        ),
    }
    factors = factorize(train, _select_best_trial(trials["factors"]))
    for side in OTHER_SIDE:
        predict_with_neighbours = partial(
            predict_from_neighbours, train, factors, test, side
        )
        errors = search(
            NeighbourSettings,
            NEIGHBOUR_GRID,
            partial(compute_rmse, predict_with_neighbours),
        )
        trials[f"{side}_neighbours"] = errors

    rows = [
        (model, repr(settings), error, settings == _select_best_trial(errors))
        for model, errors in trials.items()
        for settings, error in errors.items()
    ]
    schema = "model string, settings string, rmse double, is_best boolean"
    return create_small_dataframe(train.sparkSession, rows, schema)


def _select_best_trial(errors: Mapping[Choice, float]) -> Choice:
    """Return the trial with the lowest error, breaking ties in favour of the earliest."""
    return min(errors, key=errors.__getitem__)
