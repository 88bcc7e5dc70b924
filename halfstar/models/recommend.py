"""Top-k recommendations from the additive model, without scoring every user-movie pair.

The model ranks movies in the same order for all users, so a user's recommendations are the
highest-ranked movies they haven't rated. For nearly all users these lie in a short prefix (the
head) of the ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count_if,
    least,
    lit,
    posexplode,
    sequence,
    size,
    zeroifnull,
)

from halfstar.functions.numbers import double
from halfstar.models.effects import EffectsModel
from halfstar.operators.lookup import attach
from halfstar.operators.ranking import (
    with_running_total,
    get_top_k_per_group,
    get_top_k,
)
from halfstar.operators.skew import repeat_rows
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized

DEFAULT_TOP_K = 10
CANDIDATE_HEAD_SIZE = 256
SCORE_DECIMALS = 9


def recommend(
    model: EffectsModel,
    history: DataFrame,
    catalogue: DataFrame,
    k: int = DEFAULT_TOP_K,
    head_length: int = CANDIDATE_HEAD_SIZE,
) -> DataFrame:
    """Return the top ``k`` movies for each user in the model, excluding those in their ``history``.

    Candidates must be in both the model and the catalogue. ``head_length`` affects only
    performance: users who exhaust the head fall back to the full ranking.
    """
    score = sum(col(f"b_{term}") for term in model.tables if term != "user")
    scored_df = model.movie_terms().rows.select("movie_id", score.alias("score"))
    top_k_df = _select_top_unrated(model, scored_df, history, catalogue, k, head_length)
    pred = double(model.mean) + col("b_user") + col("score")
    return top_k_df.select("user_id", "place", "movie_id", pred.alias("pred"))


def recommend_popular(
    model: EffectsModel,
    history: DataFrame,
    catalogue: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend by popularity (``n_ratings``), with the same users and candidates as ``recommend``."""
    scored_df = model.tables["movie"].rows.select(
        "movie_id", col("n_movie").alias("score")
    )
    top_k_df = _select_top_unrated(
        model, scored_df, history, catalogue, k, CANDIDATE_HEAD_SIZE
    )
    return top_k_df.select(
        "user_id", "place", "movie_id", col("score").alias("n_ratings")
    )


def _select_top_unrated(
    model: EffectsModel,
    scored_df: DataFrame,
    history: DataFrame,
    catalogue: DataFrame,
    k: int,
    head_length: int,
) -> DataFrame:
    candidates_df = scored_df.join(catalogue, "movie_id", "left_semi")
    order_by = [F.round("score", SCORE_DECIMALS).desc(), col("movie_id")]
    head = materialize(
        get_top_k(candidates_df, order_by, head_length).withColumnRenamed(
            "place", "rank"
        )
    )
    pairs = history.select("user_id", "movie_id")

    rated_df = (
        _get_rated_ranks(pairs, head)
        .groupBy("user_id")
        .agg(collect_set("rank").alias("seen"))
    )
    rated_ranks = coalesce("seen", array())
    top_ranks = F.slice(sequence(lit(1), size(rated_ranks) + k), 1, head.n_rows)
    unrated_ranks = F.slice(array_except(top_ranks, rated_ranks), 1, k)
    needs_fallback = (size("free") < k) & lit(head.n_rows == head_length)
    users = materialize(
        model.tables["user"]
        .rows.join(rated_df, "user_id", "left")
        .select("user_id", "b_user", unrated_ranks.alias("free")),
        n_short=count_if(needs_fallback),
    )
    selected_ranks_df = (
        users.rows.filter(~needs_fallback)
        .select("user_id", "b_user", posexplode("free").alias("index", "rank"))
        .withColumn("place", col("index") + 1)
    )
    top_k_df = _attach_movie_ids(selected_ranks_df, head)
    if not users.totals["n_short"]:
        return top_k_df

    fallback_users = Sized(
        users.rows.filter(needs_fallback).drop("free"), users.totals["n_short"]
    )
    ranking = materialize(with_running_total(candidates_df, order_by, lit(1), "rank"))
    return top_k_df.unionByName(
        _attach_movie_ids(
            _select_fallback_candidates(fallback_users, pairs, ranking, k), ranking
        )
    )


def _get_rated_ranks(pairs: DataFrame, ranking: Sized) -> DataFrame:
    ranks_df = attach(pairs, {"movie_id": ranking.select("movie_id", "rank")})
    return ranks_df.filter(col("rank").isNotNull()).select("user_id", "rank")


def _select_fallback_candidates(
    users: Sized, pairs: DataFrame, ranking: Sized, k: int
) -> DataFrame:
    """Return each user's top ``k`` unrated ranks from the full ranking.

    For a user who has rated ``n`` candidates, only the first ``n + k`` ranks need to be checked.
    """
    user_pairs_df = attach(pairs, {"user_id": users}).filter(col("b_user").isNotNull())
    rated_df = materialize(_get_rated_ranks(user_pairs_df, ranking).distinct()).rows
    rated_counts_df = users.rows.join(
        rated_df.groupBy("user_id").count(), "user_id", "left"
    )
    max_rank = least(zeroifnull("count") + k, lit(ranking.n_rows))
    unrated_df = repeat_rows(rated_counts_df, max_rank, "rank").join(
        rated_df, ["user_id", "rank"], "left_anti"
    )
    return get_top_k_per_group(unrated_df, "user_id", [col("rank")], k)


def _attach_movie_ids(selected_ranks_df: DataFrame, ranking: Sized) -> DataFrame:
    joined_df = attach(selected_ranks_df, {"rank": ranking})
    return joined_df.select("user_id", "place", "movie_id", "b_user", "score")
