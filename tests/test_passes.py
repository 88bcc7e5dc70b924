"""Tests that iterative fits avoid reshuffling the ratings and match the sums from plain joins."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.models import rating_blocks
from halfstar.models.backfit import backfit
from halfstar.models.block_sums import SumSpec
from halfstar.models.by_user import ByUser
from halfstar.models.content import fit_content
from halfstar.models.evaluation import genres_affinity
from halfstar.models.fitting import fit_effects, fit_grid
from halfstar.models.joint import fit_jointly
from halfstar.models.rating_blocks import RatingBlocks, make_regularized_user_step
from halfstar.models.tuning import TuningSet, compute_error_curves
from halfstar.operators.draw import HoldoutSpec, stratified_holdout, build_sampling_pool
from halfstar.operators.splits import OUTER, split_holdout
from halfstar.queries import tuning
from halfstar.queries.tuning_sql import FINAL_LEADERBOARD
from tests.compare import assert_matches_sql, assert_same_rows

pytestmark = pytest.mark.usefixtures("no_broadcast", "scalable_plans")

N_ROWS = 12_000


def make_ratings(
    spark, user_expr: str = "id % 401", movie_expr: str = "id % 53"
) -> DataFrame:
    """Generate synthetic ratings, including duplicate (user, movie) pairs."""
    columns = (
        f"{user_expr} AS user_id",
        f"{movie_expr} AS movie_id",
        "pmod(hash(id), 10) / 2 AS rating",
    )
    return spark.range(0, N_ROWS, 1, 2).selectExpr(*columns)


def count_rating_shuffles(plans: list[str]) -> int:
    """Count the shuffles whose input includes the rating column."""
    return len(re.findall(r"Exchange .*\n[^[]*\[[^]]*\brating#", "\n".join(plans)))


@pytest.mark.parametrize("hot_user", ["7", "NULL"])
def test_block_pass_matches_plain_joins_with_hot_user_and_missing_ids(
    spark, monkeypatch, hot_user
):
    monkeypatch.setattr(rating_blocks, "RATINGS_PER_BLOCK", N_ROWS // 3)
    user_expr = f"if(id % 2 = 0, {hot_user}, shiftleft(id % 1201, 40))"
    ratings = make_ratings(spark, user_expr, "nullif(if(id % 5 = 0, 1, id % 3001), 2)")
    movies = (
        spark.range(1, 4000)
        .filter("id % 7 > 0")
        .selectExpr("id AS movie_id", "sin(id) AS b")
    )
    data = RatingBlocks.prepare(ratings, N_ROWS)
    step = make_regularized_user_step(lambda r, b: r - b, 2.0)
    assert data.hot_users and data.blocks.buckets.count == 3

    users = ratings.join(movies, "movie_id", "left").groupBy("user_id")
    users = users.agg(
        expr("double(count(*))"), expr("sum(rating - b) / (count(*) + 2) AS x")
    )
    assert_same_rows(data.per_user(movies, step), users.collect())

    products = {"n": (), "x": (1,), "rx": (0, 1), "xx": (1, 1)}
    sums = data.per_movie(
        movies, step, SumSpec(lambda rating, _, x: [rating, x], products)
    )
    agg_exprs = (expr(f"sum({term})") for term in ("1D", "x", "rating * x", "x * x"))
    expected = (
        ratings.join(users, "user_id", "left").groupBy("movie_id").agg(*agg_exprs)
    )
    assert_same_rows(sums, expected.collect())


def make_catalogue(spark) -> DataFrame:
    """Generate a synthetic movie catalogue."""
    columns = (
        "id AS movie_id",
        "int(id % 3) AS release_year",
        "string(id % 4) AS genres",
    )
    return spark.range(0, 50, 1, 1).selectExpr(*columns)


def test_backfitting_shuffles_ratings_once(spark, plans):
    backfit(make_ratings(spark), make_catalogue(spark), passes=1)
    assert count_rating_shuffles(plans) == 1


def test_joint_fit_shuffles_ratings_once(spark, plans):
    assert fit_jointly(make_ratings(spark), tolerance=1e-5).iterations > 0
    assert count_rating_shuffles(plans) == 1


def get_join_task_counts(plans: list[str]) -> list[int]:
    """Return the partition count of each hash shuffle whose input includes the rating column."""
    shuffle_pattern = (
        r"Exchange hashpartitioning\(.*, (\d+)\),.*\n[^[]*\[[^]]*\brating#"
    )
    return [int(n_tasks) for n_tasks in re.findall(shuffle_pattern, "\n".join(plans))]


def test_genre_affinity_aggregation_reuses_user_join_partitioning(spark, plans):
    ratings = make_ratings(spark)
    rows = genres_affinity(
        fit_effects(ratings, make_catalogue(spark)), ratings
    ).collect()
    assert sum(row.n for row in rows) == N_ROWS
    assert not re.search(r"hashpartitioning\(user_id#\w+, genres#", plans[-1])


def test_content_fit_shuffles_by_user_and_genres_once(spark, plans):
    fit_content(make_ratings(spark), make_catalogue(spark))
    assert (
        len(re.findall(r"hashpartitioning\(user_id#\w+, genres#", "\n".join(plans)))
        == 1
    )


def count_user_block_builds(plans: list[str]) -> int:
    """Count the plans that pack ratings into user blocks."""
    return sum("MapInArrow pack(" in plan for plan in plans)


@pytest.mark.parametrize(
    ("hot_user", "tested"), [("7", "movie_id > 0"), ("NULL", "true")]
)
def test_tuning_and_refitting_share_one_ratings_shuffle(
    spark, plans, configure, hot_user, tested
):
    train = make_ratings(
        spark, f"if(id % 2 = 0, {hot_user}, id % 401)", "nullif(id % 53, 0)"
    )
    test = make_ratings(spark, "id % 397", "id % 47").filter(tested)
    other = make_ratings(spark, "id % 450", "id % 60")
    catalogue = make_catalogue(spark)
    penalties = [0.0, 3.0]
    model_sizes = (0, 1, 2, 4)
    by_user = ByUser(train, test, other)
    all_ratings = train.union(test).union(other)
    curves = TuningSet.of(train, test, catalogue, 2, by_user).curves(
        {k: penalties for k in model_sizes}
    )
    model = fit_effects(all_ratings, catalogue, 3.0, by_user)
    assert count_rating_shuffles(plans) == 1

    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    expected_curves = compute_error_curves(
        fit_grid(train, catalogue, penalties), test, *model_sizes
    )
    for actual, expected in zip(curves.values(), expected_curves, strict=True):
        assert actual.n == expected.n
        assert_same_rows(
            actual.errors.items(), expected.errors.items(), tolerance=1e-12
        )
    assert_same_rows(
        model.as_table(), fit_effects(all_ratings, catalogue, 3.0).as_table().collect()
    )


def is_fitted_in_blocks(plans: list[str]) -> bool:
    """Return whether user blocks were built once and no fit joined the ratings to movies."""
    return count_user_block_builds(plans) == 1 and not any(
        "centred#" in plan for plan in plans
    )


def test_bootstrap_interval_refit_reuses_tuning_blocks(
    spark, sample_dir, plans, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    rows = tuning.rmse_bootstrap_interval(spark, sample_dir).collect()
    assert is_fitted_in_blocks(plans)
    assert [row.ci_low < row.rmse < row.ci_high for row in rows] == [True] * 3


def test_final_leaderboard_refit_reuses_tuning_blocks(
    spark, sample_dir, plans, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    assert_matches_sql(
        tuning.final_leaderboard(spark, sample_dir), FINAL_LEADERBOARD, sample_dir
    )
    assert is_fitted_in_blocks(plans)


def test_bitmap_lookup_finds_cold_start_ids_of_any_sign_and_magnitude(
    spark, plans, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    ratings = make_ratings(
        spark, "if(id % 9 = 0, xxhash64(id), id % 7001 - 3000)", "id % 9001 - 64"
    )
    holdout = split_holdout(
        ratings.selectExpr("*", "0L AS rated_secs"), HoldoutSpec(OUTER)
    )
    assert "hashpartitioning(id#" not in "\n".join(plans)
    train, warm, cold = (
        df.collect() for df in (holdout.kept, holdout.warm, holdout.cold)
    )
    users = {row.user_id for row in train}
    movies = {row.movie_id for row in train}
    assert {row.user_id in users and row.movie_id in movies for row in warm} == {True}
    assert {row.user_id in users and row.movie_id in movies for row in cold} == {False}


def test_holdout_is_exact_when_cutoff_falls_among_coarse_sort_keys(spark):
    # Half of the rows are duplicates of one row, which moves the cutoff far from its expected value.
    columns = "if(id % 2 = 0, 0, id) AS user_id", "1L AS movie_id", "3D AS rating"
    ratings = spark.range(400_000).selectExpr(*columns, "0L AS rated_secs")
    spec = HoldoutSpec(OUTER)
    assert (
        build_sampling_pool(ratings, spec).rows.select(spec.ticket).distinct().count()
        < 25_000
    )
    held_out = stratified_holdout(ratings, spec).filter("held").select("user_id")
    assert_same_rows(
        held_out, ratings.orderBy(spec.digest).limit(40_000).select("user_id").collect()
    )
