"""Exact top-k recommendations from a factor model, without scoring every user-movie pair.

A movie's ``reach`` is the combined norm of its bias and factor vector. Multiplied by a user's norm,
it gives an upper bound on their score (Teflioudi et al. 2015). Movies are broadcast in bounded
blocks in descending order of ``reach``. Within a block, only clusters that could change a user's
top k are scored (see ``movie_tree``), and the search ends for a user once their k-th score exceeds
the bound for all remaining movies. Users are never joined with movies, and the ratings are scanned
twice regardless of the number of blocks.

Vectors are scaled so that the largest norms are comparable to the highest biases. The first block
then contains the extremes of both, allowing early termination for users with large factor vectors
as well as those with near-zero ones.
"""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    broadcast,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    greatest,
    hypot,
    lit,
    percentile_approx,
    posexplode,
    when,
    zeroifnull,
)

from halfstar.functions.numbers import double
from halfstar.functions.vectors import norm
from halfstar.models.factorization import FactorModel
from halfstar.models.movie_tree import BOUND_TOLERANCE, MovieTree
from halfstar.models.recommend import DEFAULT_TOP_K
from halfstar.operators.bloom import bloom_inner_join
from halfstar.operators.lookup import attach
from halfstar.operators.ranking import with_running_total
from halfstar.session import union_all
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized, compute_stats

MOVIES_PER_BLOCK = 65_536

log = logging.getLogger(__name__)


def recommend_by_factors(
    model: FactorModel,
    history: DataFrame,
    catalogue: DataFrame,
    k: int = DEFAULT_TOP_K,
    movies_per_block: int = MOVIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` movies for each user in the model, excluding their ``history``.

    Candidates must be in both the model and the catalogue. ``movies_per_block`` limits the size
    of each broadcast and does not affect the results.
    """
    users = model.tables["user"].rows
    user_norm = norm("user_vector", model.rank)
    mean_user_norm = users.agg(avg(user_norm)).first()[0] or 1.0
    clipped_bias = greatest("b_movie", lit(0.0))
    movie_norm = norm("movie_vector", model.rank)
    movies = model.tables["movie"].rows.join(catalogue, "movie_id", "left_semi")
    quantile = (
        1 - movies_per_block / max(model.tables["movie"].n_rows, movies_per_block) / 2
    )
    high_bias, high_norm = movies.agg(
        *(percentile_approx(x, quantile) for x in (clipped_bias, movie_norm))
    ).first()
    norm_weight = high_bias / high_norm if high_bias and high_norm else mean_user_norm
    movies = movies.withColumn("reach", hypot(clipped_bias, norm_weight * movie_norm))
    ranked = materialize(
        with_running_total(movies, [desc("reach"), "movie_id"], lit(1), "rank")
    )

    active_users = users.withColumns(
        {
            "movie_ids": array_repeat(lit(0).cast("long"), k),
            "scores": array_repeat(lit(-math.inf), k),
            "n_scored": lit(0).cast("long"),
        }
    )
    schema = active_users.schema.toNullable()
    finished = []
    n_scored = 0
    remaining_history = None
    for start in range(0, ranked.n_rows, movies_per_block):
        end = start + movies_per_block
        block = ranked.rows.filter(col("rank").between(start + 1, end))
        if start == 0:
            block_history = history.join(
                broadcast(block.select("movie_id")), "movie_id", "left_semi"
            )
            seen = block_history.groupBy("user_id").agg(
                collect_set("movie_id").alias("seen")
            )
        else:
            remaining_history = remaining_history or _build_remaining_block_history(
                history, active_users, ranked, movies_per_block
            )
            seen = remaining_history.rows.filter(col("start") == start).drop("start")
        table = block.withColumn(
            "promise", hypot(clipped_bias, mean_user_norm * movie_norm)
        ).toArrow()
        table = table.sort_by([("promise", "descending"), ("movie_id", "ascending")])
        upper_bound = (
            min(table["reach"].to_pylist()) * hypot(1.0, user_norm / norm_weight)
            + BOUND_TOLERANCE
        )
        is_active = lit(end < ranked.n_rows) & (col("scores")[k - 1] <= upper_bound)
        tree = MovieTree(table, mean_user_norm)
        block_result = materialize(
            active_users.join(seen, "user_id", "left").mapInArrow(tree.improve, schema),
            n_open=count_if(is_active),
            n_scored=zeroifnull(F.sum(when(~is_active, col("n_scored")))),
        )
        finished.append(block_result.rows.filter(~is_active))
        active_users = block_result.rows.filter(is_active)
        n_scored = n_scored + block_result.totals["n_scored"]
        if not block_result.totals["n_open"]:
            break
    log.info(
        "scored %d of %d pairs", n_scored, model.tables["user"].n_rows * ranked.n_rows
    )

    score = col("scores")[col("index")]
    pred = double(model.mean) + col("b_user") + score
    return (
        union_all(finished or [active_users])
        .select("*", posexplode("movie_ids").alias("index", "movie_id"))
        .filter(score > -math.inf)
        .select(
            "user_id", (col("index") + 1).alias("place"), "movie_id", pred.alias("pred")
        )
    )


def _build_remaining_block_history(
    history: DataFrame, active_users: DataFrame, ranked: Sized, block_size: int
) -> Sized:
    """Collect the ``seen`` movies per remaining block for users still active after the first.

    The result is stored sorted by block ``start``, so each block reads only its own rows.
    """
    active_history = bloom_inner_join(
        history["user_id", "movie_id"],
        "user_id",
        compute_stats(active_users.select("user_id")),
    )
    block_start = expr(f"(rank - 1) div {block_size} * {block_size}").alias("start")
    with_block = attach(
        active_history,
        {"movie_id": ranked.select("movie_id", block_start)},
        like=history,
    )
    seen = (
        with_block.filter("start > 0")
        .groupBy("start", "user_id")
        .agg(collect_set("movie_id"))
    )
    return materialize(
        seen.toDF("start", "user_id", "seen").orderBy("start", "user_id")
    )
