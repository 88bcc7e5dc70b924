"""Tests for models beyond additive effects, using holdout accuracy and brute-force references."""

import numpy as np
import pandas as pd
import pytest

from halfstar.models import selection
from halfstar.models.content import fit_content
from halfstar.operators.enrich import select_model_columns
from halfstar.sources.tables import read_ratings, read_ratings_and_catalogue

pytestmark = pytest.mark.usefixtures("scalable_plans")


def compute_rmse(predictions: pd.DataFrame) -> float:
    assert np.isfinite(predictions.pred).all()
    return float(np.sqrt(((predictions.rating - predictions.pred) ** 2).mean()))


def get_biases_and_factors(model, entity: str) -> tuple[pd.Series, pd.DataFrame]:
    pdf = model.tables[entity].rows.toPandas().set_index(f"{entity}_id").sort_index()
    return pdf[f"b_{entity}"], pd.DataFrame(pdf[f"{entity}_vector"].tolist(), pdf.index)


@pytest.fixture(scope="module")
def odd_scores(spark, odd_dir) -> pd.DataFrame:
    return select_model_columns(read_ratings(spark, odd_dir)).toPandas()


@pytest.mark.usefixtures("no_broadcast")
def test_content_model_uses_only_year_and_genres_as_movie_features(spark, odd_dir):
    ratings, catalogue = read_ratings_and_catalogue(spark, odd_dir)
    cloned_movies = catalogue.where("movie_id < 100")
    cloned_movies = cloned_movies.withColumn(
        "movie_id", cloned_movies.movie_id + 50_000
    )
    pairs = catalogue.union(cloned_movies).selectExpr("2L AS user_id", "movie_id")
    predictions = fit_content(ratings, catalogue).predict(
        pairs, catalogue.union(cloned_movies)
    )
    pred = predictions.toPandas().set_index("movie_id").pred
    assert np.isfinite(pred).all() and pred.nunique() > 10
    assert all(
        pred[movie_id] == pred[movie_id + 50_000]
        for movie_id in pred.index
        if movie_id < 100
    )


def test_hyperparameters_are_compared_on_test_set_only(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(selection, "FACTOR_GRID", {"iterations": (1,), "rank": (1,)})
    monkeypatch.setattr(selection, "NEIGHBOUR_GRID", {"gain": (1e6, 1.0)})
    monkeypatch.setattr(
        selection, "CONTENT_GRID", {"tastes": (("b_user",),), "penalty": (1e15,)}
    )
    ratings, catalogue = read_ratings_and_catalogue(spark, odd_dir)
    test = select_model_columns(ratings).where("user_id < 50")
    best = (
        selection.compare_settings(ratings, test, catalogue).where("is_best").collect()
    )
    best = {row.model: row for row in best}
    assert len(best) == 4 and "gain=1.0" in best["user_neighbours"].settings
    mean = select_model_columns(ratings).toPandas().rating.mean()
    assert best["content"].rmse == pytest.approx(
        compute_rmse(test.toPandas().assign(pred=mean))
    )
