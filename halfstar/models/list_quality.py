"""Ranking metrics for top-k recommendations, based on movies that users later rate highly."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    lit,
    log2,
    try_divide,
    zeroifnull,
)

from halfstar.models.effects import EffectsModel
from halfstar.models.recommend import DEFAULT_TOP_K
from halfstar.operators.bloom import bloom_inner_join
from halfstar.operators.lookup import attach
from halfstar.operators.upsert import RATING_KEY_COLUMNS, upsert_ratings
from halfstar.session import union_all
from halfstar.storage.scratch import materialize

MIN_RELEVANT_RATING = 4.0


def get_relevant_pairs(
    feed: DataFrame,
    model: EffectsModel,
    history: DataFrame,
    catalogue: DataFrame,
    min_rating: float = MIN_RELEVANT_RATING,
) -> DataFrame:
    """Return recommendable pairs whose latest rating in the feed is at least ``min_rating``.

    A pair is recommendable if its user is in the model, and its movie is in both the model and
    the catalogue but not in the user's ``history``.
    """
    high_ratings = upsert_ratings(feed.limit(0), feed).filter(
        col("rating") >= min_rating
    )
    relevant = materialize(high_ratings.select(*RATING_KEY_COLUMNS))
    movies = model.tables["movie"].select("movie_id")
    candidates = movies.derive(movies.rows.join(catalogue, "movie_id", "left_semi"))
    eligible = bloom_inner_join(relevant.rows, "movie_id", candidates)
    eligible = bloom_inner_join(
        eligible, "user_id", model.tables["user"].select("user_id")
    )
    return eligible.join(
        bloom_inner_join(
            history.select(*RATING_KEY_COLUMNS), RATING_KEY_COLUMNS, relevant
        ).distinct(),
        [*RATING_KEY_COLUMNS],
        "anti",
    )


def evaluate_recommendations(
    recommendations_by_method: Mapping[str, DataFrame],
    relevant_pairs: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return one row of ranking metrics per recommendation ``method``.

    Recommendations need ``user_id``, ``place`` and ``movie_id`` columns. ``relevant_pairs`` must
    be deduplicated, and ``n_users`` counts its users. Precision, recall and normalized discounted
    cumulative gain (NDCG; Järvelin and Kekäläinen 2002) are averaged over those users, and are
    null if there are none. ``n_movies`` counts the distinct movies that the method recommends.
    """
    relevant_pairs = materialize(relevant_pairs)
    users = materialize(
        relevant_pairs.rows.groupBy("user_id").agg(count("*").alias("n_liked"))
    )
    relevant_pairs = materialize(attach(relevant_pairs.rows, {"user_id": users}))
    ideal_dcgs = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = ideal_dcgs[least("n_liked", lit(k)) - 1]
    # Each hit contributes additively to its user's metrics, so no groupBy on user is needed.
    contributions = {
        "mean_precision": lit(1 / k),
        "mean_recall": 1 / col("n_liked"),
        "mean_ndcg": 1 / log2(col("place") + 1) / ideal_dcg,
    }
    n_users = lit(users.n_rows).cast("long")
    mean_metrics = [
        try_divide(zeroifnull(F.sum(value)), n_users).alias(name)
        for name, value in contributions.items()
    ]
    return union_all(
        bloom_inner_join(recommendations, RATING_KEY_COLUMNS, relevant_pairs)
        .agg(count("*").alias("n_hits"), *mean_metrics)
        .select(lit(method).alias("method"), n_users.alias("n_users"), "*")
        .withColumn(
            "n_movies", recommendations.agg(count_distinct("movie_id")).scalar()
        )
        for method, recommendations in recommendations_by_method.items()
    )
