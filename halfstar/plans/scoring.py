"""Run batch inference with stored models, without reading their training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from halfstar.models.blend import BlendedModel
from halfstar.models.effects import EffectsModel
from halfstar.models.factorization import FactorModel
from halfstar.models.fold_in import fold_in
from halfstar.models.forest import ForestModel
from halfstar.models.store import read_model_metadata
from halfstar.operators.enrich import deduplicate_valid_events
from halfstar.operators.novelty import NOVELTY_KNOWN
from halfstar.storage.published import get_current_version, publish
from halfstar.storage.scratch import scratch_scope

SCORES_TABLE = "results/scores"
COLD_START_TABLE = "newcomer_predictions"
FACTOR_MODEL_FOLDER = "factor_model"
# Each key appears only in the metadata of its model class, so it identifies the model type.
MODEL_CLASS_BY_METADATA_KEY = {
    "penalty": EffectsModel,
    "rank": FactorModel,
    "weights": BlendedModel,
}


def load_model(
    spark: SparkSession, path: str
) -> EffectsModel | FactorModel | ForestModel | BlendedModel:
    """Load the current model at ``path``, inferring its type from the metadata."""
    metadata = read_model_metadata(spark, get_current_version(spark, path))
    return next(
        (
            MODEL_CLASS_BY_METADATA_KEY[key]
            for key in metadata
            if key in MODEL_CLASS_BY_METADATA_KEY
        ),
        ForestModel,
    ).load(spark, path)


@scratch_scope()
def score_pairs(model_path: str, pairs: DataFrame, output_dir: str) -> DataFrame:
    """Score (``user_id``, ``movie_id``) pairs with any stored model and publish ``pred``."""
    model = load_model(pairs.sparkSession, model_path).narrowed_to(pairs)
    return publish(model.predict(pairs), f"{output_dir}/{SCORES_TABLE}")


@scratch_scope()
def score_requests(
    model_path: str, requests: DataFrame, catalogue: DataFrame, output_dir: str
) -> DataFrame:
    """Score every request with a stored additive model and publish the predictions.

    ``basis`` indicates which IDs are unseen; a null ID counts as unseen. ``pred_fallback`` treats
    their effects as zero. ``pred`` equals ``pred_fallback`` if both IDs are known, otherwise null.
    """
    model = load_model(requests.sparkSession, model_path)
    if not isinstance(model, EffectsModel):
        raise ValueError(
            f"only an additive model can fall back on a catalogue, not {model_path}"
        )
    predictions = model.narrowed_to(requests).predict_with_fallback(requests, catalogue)
    pred_columns = {
        "pred": when(col("basis") == NOVELTY_KNOWN, col("pred")),
        "pred_fallback": col("pred"),
    }
    return publish(
        predictions.withColumns(pred_columns), f"{output_dir}/{SCORES_TABLE}"
    )


@scratch_scope()
def add_newcomers(model_path: str, feed: DataFrame, output_dir: str) -> DataFrame:
    """Fold the feed's cold-start IDs into a factor model; save it and their event predictions.

    The model is written last, so an interrupted run is safe to retry even when the output
    overwrites the input model.
    """
    fold_in_result = fold_in(
        FactorModel.load(feed.sparkSession, model_path), deduplicate_valid_events(feed)
    )
    predictions = publish(
        fold_in_result.predictions, f"{output_dir}/{COLD_START_TABLE}"
    )
    fold_in_result.model.save(f"{output_dir}/{FACTOR_MODEL_FOLDER}")
    return predictions
