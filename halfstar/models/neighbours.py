"""Collaborative filtering over all neighbours, in time linear in the number of ratings.

A prediction is a baseline plus a multiple of the regularized mean, over all neighbours, of
similarity times residual. The similarity of two movies, or of two users, is the cosine of their
latent vectors, so dissimilar neighbours contribute with a negative weight. Because the cosine is a
dot product, the sum over the neighbours can be precomputed independently of the target (Koren
2010). This avoids computing pairwise similarities or truncating the neighbourhood.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sqrt

from halfstar.functions.aggregates import sql_array
from halfstar.functions.vectors import dot
from halfstar.models.block_sums import SumSpec
from halfstar.models.factorization import OTHER_SIDE, FactorModel
from halfstar.models.rating_blocks import RatingBlocks
from halfstar.operators.enrich import select_model_columns
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized


@dataclass(frozen=True)
class NeighbourSettings:
    """Hyperparameters of the neighbourhood model.

    The sum over ``n`` neighbours is multiplied by ``gain / (n + penalty)``. ``damping`` is added to
    each squared norm, so that a vector learned from very little data has near-zero similarities.
    """

    gain: float = 2.0
    penalty: float = 5.0
    damping: float = 0.01


DEFAULT_NEIGHBOUR_SETTINGS = NeighbourSettings()


def predict_from_neighbours(
    ratings: DataFrame,
    factors: FactorModel,
    pairs: DataFrame,
    alike: str,
    settings: NeighbourSettings = DEFAULT_NEIGHBOUR_SETTINGS,
    blocks: RatingBlocks | None = None,
) -> DataFrame:
    """Add a ``pred`` column, which is null unless both the user and the movie were in training.

    Set ``alike`` to 'movie' for item-based filtering (the user's ratings of similar movies), or to
    'user' for user-based filtering (similar users' ratings of the movie). ``factors`` must have
    been fitted on ``ratings``. Item-based filtering aggregates by user, so passing the ``blocks``
    from that fit avoids a shuffle.
    """
    group_side = OTHER_SIDE[alike]
    vector_col = f"{alike}_vector"
    norm = sqrt(dot(vector_col, vector_col, factors.rank) + settings.damping)
    blocks = blocks if group_side == "user" else None
    neighbourhoods = _aggregate_neighbourhoods(
        ratings, factors, alike, norm, settings.penalty, blocks
    )
    joined_df = replace(
        factors, tables=factors.tables | {group_side: neighbourhoods}
    ).look_up(pairs)
    pred = (
        factors.baseline()
        + settings.gain * dot(vector_col, "pull", factors.rank) / norm
    )
    return joined_df.select(*pairs.columns, pred.alias("pred"))


def _aggregate_neighbourhoods(
    ratings: DataFrame,
    factors: FactorModel,
    alike: str,
    norm: Column,
    penalty: float,
    blocks: RatingBlocks | None,
) -> Sized:
    """Return the bias and the ``pull`` vector of each id on the side opposite to ``alike``.

    ``pull`` is the regularized mean of the neighbours' normalized vectors times their residuals.
    An id's bias is constant across its residuals, so it is subtracted after aggregation. The
    grouping id is aliased to ``user_id``, so each pass shuffles only the neighbours' features.
    """
    group_side = OTHER_SIDE[alike]
    mean = factors.mean
    dims = range(factors.rank)
    id_cols = col(f"{group_side}_id").alias("user_id"), col(f"{alike}_id").alias(
        "movie_id"
    )
    aliased_df = select_model_columns(ratings).select(*id_cols, "rating")
    rating_blocks = blocks or RatingBlocks.prepare(aliased_df, aliased_df.count())
    normalized_cols = (
        (col(f"{alike}_vector")[i] / norm).alias(f"axis{i}") for i in dims
    )
    neighbours_df = factors.tables[alike].rows.select(
        id_cols[1], f"b_{alike}", *normalized_cols
    )
    products = {"n": ()} | {f"plain{i}": (i,) for i in dims}
    products |= {f"weighted{i}": (i, factors.rank) for i in dims}
    sum_spec = SumSpec(
        lambda rating, bias, *vector: [*vector, rating - mean - bias], products
    )
    weighted_mean = sql_array(
        f"(weighted{i} - b_{group_side} * plain{i}) / (n + {penalty!r}D)" for i in dims
    )
    neighbourhoods = materialize(
        rating_blocks.user_sums(neighbours_df, sum_spec)
        .withColumnRenamed("user_id", f"{group_side}_id")
        .join(factors.tables[group_side].rows, f"{group_side}_id")
        .select(f"{group_side}_id", f"b_{group_side}", weighted_mean.alias("pull"))
    )
    if blocks is None:
        rating_blocks.discard()
    return neighbourhoods
