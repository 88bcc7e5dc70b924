"""Queries that fit the additive model on all stored ratings, then apply and evaluate it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from halfstar.functions.numbers import double
from halfstar.models import evaluation
from halfstar.models.backfit import backfit
from halfstar.models.effects import TERM_KEYS, EffectsModel, effect_report
from halfstar.models.fitting import fit_effects, compute_movie_totals
from halfstar.models.joint import ConvergenceError, fit_jointly
from halfstar.models.list_quality import evaluate_recommendations, get_relevant_pairs
from halfstar.models.recommend import recommend, recommend_popular
from halfstar.plans.training import MODEL_FOLDER
from halfstar.session import run_concurrently, union_all
from halfstar.settings import DEFAULT_PENALTY
from halfstar.sources.tables import (
    read_new_ratings,
    read_ratings,
    read_ratings_and_catalogue,
    read_table,
)
from halfstar.storage.published import publish
from halfstar.storage.scratch import resolve_output_folder, scratch_scope

CONVERGENCE_TABLE = "convergence"
JOINT_EFFECTS_TABLE = "joint_effects"


def movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's effect as its mean deviation from the global mean rating."""
    return effect_report(
        compute_movie_totals(read_ratings(spark, data_dir)).effects(0.0).rows, "movie"
    )


def movie_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the unregularized movie effects."""
    return evaluation.movie_effect_histogram(
        compute_movie_totals(read_ratings(spark, data_dir))
    )


def reg_movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate regularized movie effects, shrinking rarely rated movies towards zero."""
    return effect_report(
        compute_movie_totals(read_ratings(spark, data_dir))
        .effects(DEFAULT_PENALTY)
        .rows,
        "movie",
    )


def reg_user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate regularized user effects from the residuals of the movie effects."""
    return effect_report(
        fit_effects(read_ratings(spark, data_dir)).tables["user"].rows, "user"
    )


def reg_year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate regularized release-year effects from the residuals of movie and user effects."""
    return effect_report(_fit_four_effects(spark, data_dir).tables["year"].rows, "year")


def reg_genres_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate regularized genre-combination effects from the residuals of the other effects."""
    return effect_report(
        _fit_four_effects(spark, data_dir).tables["genres"].rows, "genres"
    )


def user_genres_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's affinity for each genre combination from the four-effect residuals."""
    return evaluation.genres_affinity(
        _fit_four_effects(spark, data_dir), read_ratings(spark, data_dir)
    )


def effect_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each request's prediction into the global mean and the four effects."""
    model = _fit_four_effects(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    components = double(model.mean).alias("mu"), *(f"b_{term}" for term in model.tables)
    return _look_up_effects(model, requests).select(*requests.columns, *components)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the two-effect and four-effect models."""
    model = _fit_four_effects(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    pred_columns = model.prediction(2).alias("pred_two"), model.prediction(4).alias(
        "pred_four"
    )
    return _look_up_effects(model, requests).select(*requests.columns, *pred_columns)


def cold_start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request, falling back to the available effects for unseen users or movies."""
    ratings, catalogue = read_ratings_and_catalogue(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    predictions = fit_effects(ratings, catalogue).predict_with_fallback(
        requests, catalogue
    )
    return predictions.select("request_id", "basis", "pred")


def recommend_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated movies by predicted rating."""
    ratings, catalogue = read_ratings_and_catalogue(spark, data_dir)
    return recommend(fit_effects(ratings, catalogue), ratings, catalogue)


def evaluate_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics on the feed for the recommendations and a popularity baseline."""
    ratings, catalogue = read_ratings_and_catalogue(spark, data_dir)
    recommender_args = fit_effects(ratings, catalogue), ratings, catalogue
    effects_recs, popular_recs, relevant_pairs = run_concurrently(
        spark,
        lambda: recommend(*recommender_args),
        lambda: recommend_popular(*recommender_args),
        lambda: get_relevant_pairs(
            read_table(spark, data_dir, "rating_feed"), *recommender_args
        ),
    )
    return evaluate_recommendations(
        {"effects": effects_recs, "popular": popular_recs}, relevant_pairs
    )


def evaluate_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE on the feed as each effect is added, and count events that can't be scored."""
    model = _fit_four_effects(spark, data_dir)
    return evaluation.error_by_model_size(model, read_new_ratings(spark, data_dir))


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE on the feed with and without regularization, by number of training ratings."""
    ratings = read_ratings(spark, data_dir)
    return evaluation.error_by_support(ratings, read_new_ratings(spark, data_dir))


@scratch_scope()
def joint_movie_user_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit movie and user effects jointly, and publish them with a convergence report."""
    output_path = resolve_output_folder(spark, output_dir)
    try:
        fit = fit_jointly(read_ratings(spark, data_dir))
    except ConvergenceError as exc:
        publish(exc.fit.convergence(), f"{output_path}/{CONVERGENCE_TABLE}")
        raise
    publish(fit.convergence(), f"{output_path}/{CONVERGENCE_TABLE}")
    columns = ("term", "term_id", "n", "effect")
    effects = union_all(
        table.rows.select(lit(term), TERM_KEYS[term], f"n_{term}", f"b_{term}").toDF(
            *columns
        )
        for term, table in fit.model.tables.items()
    )
    effects = effects.withColumn(
        "adjusted_mean", double(fit.model.mean) + col("effect")
    )
    return publish(effects, f"{output_path}/{JOINT_EFFECTS_TABLE}")


@scratch_scope()
def backfit_four_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfit the four effects in ten passes, save the model and return per-pass metrics."""
    fit = backfit(*read_ratings_and_catalogue(spark, data_dir))
    fit.model.save(f"{resolve_output_folder(spark, output_dir)}/{MODEL_FOLDER}")
    return fit.history


def _fit_four_effects(spark: SparkSession, data_dir: str) -> EffectsModel:
    return fit_effects(*read_ratings_and_catalogue(spark, data_dir))


def _look_up_effects(model: EffectsModel, requests: DataFrame) -> DataFrame:
    return model.in_buckets().narrowed_to(requests).look_up(requests)
