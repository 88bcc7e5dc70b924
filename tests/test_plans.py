"""Tests for the physical plans that matter most at scale."""

import re

import pytest

from halfstar.models.fitting import fit_effects
from halfstar.models.recommend import recommend
from halfstar.operators.ranking import get_top_k_per_group
from halfstar.operators.upsert import upsert_ratings
from halfstar.queries import explore, splits
from halfstar.sources.tables import read_ratings, read_ratings_and_catalogue, read_table
from halfstar.storage.scratch import materialize
from tests.compare import explain_plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = explain_plan(explore.mean_rating_by_year(spark, sample_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "movie_id:bigint,rating:double",
        "movie_id:bigint,title:string",
    ]
    assert "LessThan(rating,Infinity)" in plan


def test_holdouts_are_flagged_without_shuffle_or_sort(spark, sample_dir):
    for query in (
        splits.stratified_split,
        splits.holdout_drop_cold,
        splits.approx_holdout_split,
    ):
        assert not re.search(
            "Exchange|Sort|Window", explain_plan(query(spark, sample_dir))
        )


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in explain_plan(
        explore.top_title_days(spark, sample_dir)
    )
    ratings = read_ratings(spark, sample_dir)
    plan = explain_plan(
        get_top_k_per_group(ratings, "movie_id", [ratings.rated_secs], 10)
    )
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_upsert_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    ratings, feed = (
        read_table(spark, sample_dir, name) for name in ("ratings", "rating_feed")
    )
    plan = explain_plan(upsert_ratings(ratings, feed))
    assert "partial_max" in plan and "Window" not in plan


def test_recommendations_for_typical_users_need_no_shuffle_or_window(spark, larger_dir):
    ratings, catalogue = read_ratings_and_catalogue(spark, larger_dir)
    plan = explain_plan(recommend(fit_effects(ratings, catalogue), ratings, catalogue))
    assert not re.search("hashpartitioning|Window", plan)


@pytest.mark.usefixtures("scalable_plans")
def test_plan_guard_detects_cross_join_in_materialized_table(spark):
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))
