"""Tests for stored-model jobs: scoring, release, blending and cold start, on synthetic tables."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from halfstar import cli
from halfstar.models import effects as effects_module
from halfstar.models.fitting import fit_effects
from halfstar.models.list_quality import evaluate_recommendations
from halfstar.operators.ranking import with_exclusive_prefix_sums
from halfstar.plans import release, scoring, training
from halfstar.queries import effects
from halfstar.session import create_small_dataframe
from halfstar.sources.tables import read_ratings_and_catalogue
from halfstar.storage.published import read_published
from tests import made_up
from tests.compare import assert_same_rows
from tests.test_by_hand import (
    B_USER,
    B_YEAR,
    RATING_GRID,
    TOTAL_MOVIE_EFFECT,
    MOVIES,
    make_events,
)
from tests.test_jobs import SimulatedJobFailure, stop

pytestmark = pytest.mark.usefixtures("scalable_plans")


def test_scoring_uses_stored_model_without_reading_ratings(
    spark, tmp_path, output_dir, plans
):
    requests = [(1, 1, 1), (2, None, 1), (3, 1, 3)]
    data_dir = made_up.write_tables(
        tmp_path, ratings=RATING_GRID, movies=MOVIES, score_requests=requests
    )
    fit_effects(*read_ratings_and_catalogue(spark, data_dir)).save(f"{tmp_path}/model")
    plans.clear()
    input_args = (
        f"{data_dir}/score_requests.parquet",
        "--catalogue",
        f"{data_dir}/movies.parquet",
    )
    cli.main(["score", f"{tmp_path}/model", *input_args, "--output", output_dir])
    assert plans and not any("rating#" in plan for plan in plans)
    assert_same_rows(
        read_published(spark, f"{output_dir}/{scoring.SCORES_TABLE}"),
        [
            (
                1,
                1,
                1,
                "known",
                3 + TOTAL_MOVIE_EFFECT + B_USER,
                3 + TOTAL_MOVIE_EFFECT + B_USER,
            ),
            (2, None, 1, "new_user", None, 3 + TOTAL_MOVIE_EFFECT),
            (3, 1, 3, "new_movie", None, 3 + B_YEAR + B_USER),
        ],
    )


def test_retrain_releases_model_atomically_and_only_if_better(
    spark, tmp_path, output_dir, monkeypatch
):
    # The stored model always predicts 2 stars, while every rating in the feed is 4.
    feed = make_events(*((n, n // 10, n % 10, 4.0) for n in range(200)))
    data_dir = made_up.write_tables(tmp_path, rating_feed=feed)
    old_ratings = made_up.table(spark, "ratings", [(1, 1, 2.0, 0)])
    fit_effects(old_ratings, penalty=9.0).save(f"{output_dir}/{training.MODEL_FOLDER}")

    def retrain(min_penalty: int) -> list[tuple]:
        grid_args = (
            f"--two-effect-grid {min_penalty} 4 1 --four-effect-grid 0 1 1".split()
        )
        cli.main(["retrain", data_dir, "--output", output_dir, *grid_args])
        return read_published(
            spark, f"{output_dir}/{release.COMPARISON_TABLE}"
        ).collect()

    write_parts = effects_module.write_parts
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            effects_module, "write_parts", lambda *args: stop(write_parts(*args))
        )
        retrain(1)
    # All penalties and both model sizes tie, so the smallest of each is selected. On the next
    # run, the retrained model ties with the stored one, which is kept.
    improved = [
        ("stored", 2, 9.0, 1, 20, 2.0, False),
        ("retrained", 2, 2.0, 180, 20, 0.0, True),
    ]
    assert_same_rows(retrain(2), improved)
    tied = [
        ("stored", 2, 2.0, 180, 20, 0.0, True),
        ("retrained", 2, 3.0, 180, 20, 0.0, False),
    ]
    assert_same_rows(retrain(3), tied)
    assert training.read_model(spark, output_dir).penalty == 2.0
    for table, penalties in zip(
        training.CURVE_TABLES.values(), ([3.0, 4.0], [0.0, 1.0])
    ):
        curve = read_published(spark, f"{output_dir}/{release.RELEASE_FOLDER}/{table}")
        assert sorted(row.lam for row in curve.collect()) == penalties


def test_ranking_metrics_match_hand_computed_values(spark):
    schema = "user_id long, place int, movie_id long"
    recommendations = create_small_dataframe(
        spark, [(1, 1, 7), (1, 2, 8), (2, 1, 8), (3, 1, 9)], schema
    )
    liked_pairs = [(1, 8), (1, 5), (1, 6), (2, 8), (4, 7)]
    likes = create_small_dataframe(spark, liked_pairs, "user_id long, movie_id long")
    rank2_discount = 1 / math.log2(3)
    assert_same_rows(
        evaluate_recommendations(
            {"some": recommendations, "none": recommendations.limit(0)}, likes, k=2
        ),
        [
            (
                "some",
                3,
                2,
                1 / 3,
                (1 / 3 + 1) / 3,
                (rank2_discount / (1 + rank2_discount) + 1) / 3,
                3,
            ),
            ("none", 3, 0, 0.0, 0.0, 0.0, 0),
        ],
    )


def test_evaluation_counts_only_current_likes_of_candidate_movies(spark, tmp_path):
    # User 3's candidates are movies 1 and 2: movie 1 is rated higher, and movie 2 more often.
    ratings = [*RATING_GRID, (2, 2, 1.5, 0), (3, 9, 3.0, 0)]
    feed = make_events(
        (1, 3, 2, 5.0), (2, 3, 2, 1.0), (3, 3, 1, 4.0), (4, 3, 3, 5.0), (5, 1, 1, 5.0)
    )
    data_dir = made_up.write_tables(
        tmp_path, ratings=ratings, movies=MOVIES, rating_feed=feed
    )
    assert_same_rows(
        effects.evaluate_top_movies(spark, data_dir),
        [
            ("effects", 1, 1, 0.1, 1.0, 1.0, 2),
            ("popular", 1, 1, 0.1, 1.0, 1 / math.log2(3), 2),
        ],
    )


def test_exclusive_prefix_sums_span_range_partitions_of_hot_key(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(600).selectExpr("id", "if(id % 3 = 0, id % 40, 5) AS key")
    prefix_sums = with_exclusive_prefix_sums(df, "key", "id", {"before": col("id")})
    assert prefix_sums.filter("key = 5").select("_range").distinct().count() > 3
    rows = df.collect()
    expected = [
        (n, sum(m for m, other_key in rows[:n] if other_key == key)) for n, key in rows
    ]
    assert_same_rows(prefix_sums.select("id", "before"), expected)
