"""Tests for holdout sampling against a sort-based reference implementation."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from halfstar.operators import draw as draw_module
from halfstar.operators import splits as splits_module
from halfstar.operators.audit import audit_splits
from halfstar.operators.draw import HoldoutSpec, hash_holdout, stratified_holdout
from halfstar.operators.splits import split_ratings
from halfstar.queries.splits_sql import PREPARE_SPLITS
from halfstar.session import create_small_dataframe
from halfstar.sources.tables import read_ratings
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import table

ROW_STRATEGY = st.tuples(
    st.integers(1, 3),
    st.integers(1, 2),
    st.sampled_from([0.5, 2.2, 3.0, 5.0]),
    st.none() | st.just(9),
)


def reference_sample(rows: list[tuple], spec: HoldoutSpec) -> list[tuple]:
    boundaries = np.unique(
        np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75, 1])
    )[1:-1]

    def sort_key(row: tuple) -> tuple:
        parts = [f"{spec.seed}:{spec.name}", row[0], row[1], row[3]]
        hash_input = "|".join(str(part) for part in parts if part is not None)
        return hashlib.md5(hash_input.encode()).hexdigest(), row[2]

    flagged = []
    for stratum in range(4):
        stratum_rows = sorted(
            (row for row in rows if (boundaries < row[2]).sum() == stratum),
            key=sort_key,
        )
        quota = math.ceil(len(stratum_rows) * Fraction(str(spec.share)))
        flagged += [(*row, stratum, i < quota) for i, row in enumerate(stratum_rows)]
    return flagged


def assert_sample_matches_reference(
    spark, rows: list[tuple], spec: HoldoutSpec
) -> None:
    flagged = stratified_holdout(table(spark, "ratings", rows), spec)
    assert_same_rows(flagged, reference_sample(rows, spec))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(ROW_STRATEGY, min_size=1, max_size=60),
    share=st.sampled_from([0.1, 0.5]),
)
@example(rows=[(1, 1, 3.0, None)] * 25, share=0.1)
@example(
    rows=[(1, 1, 5.0, 9)] * 30 + [(1, 1, 0.5, 9)] * 2 + [(1, 1, 2.2, 9)] * 3, share=0.1
)
def test_quotas_are_exact_with_ties_and_duplicates(spark, rows, share):
    assert_sample_matches_reference(spark, rows, HoldoutSpec("outer", share=share))


def test_stratified_holdout_supports_continuous_ratings(spark):
    rng = random.Random(1)
    rows = [(i % 97, i % 31, rng.gauss(0, 2), i) for i in range(4000)]
    assert_sample_matches_reference(
        spark, rows, HoldoutSpec("inner", seed=5, share=0.07)
    )


def test_hash_prefix_collisions_preserve_digest_order(spark, monkeypatch):
    monkeypatch.setattr(draw_module, "TICKET_DIGITS", 1)
    assert_sample_matches_reference(
        spark, [(i, 1, 3.0, i) for i in range(500)], HoldoutSpec("outer")
    )


def test_quota_rounds_up_without_floating_point_error():
    assert [HoldoutSpec("outer", share=0.07).quota(n) for n in (0, 1, 100, 101)] == [
        0,
        1,
        7,
        8,
    ]
    with pytest.raises(ValueError, match="between 0 and 1"):
        HoldoutSpec("outer", share=1)


def test_splits_ignore_partitioning_and_holdouts_have_no_cold_start_ids(
    spark, sample_dir
):
    ratings = read_ratings(spark, sample_dir)
    splits = split_ratings(ratings)
    repartitioned_splits = split_ratings(ratings.repartition(5, "rated_secs"))
    assert_same_rows(splits.labelled(), repartitioned_splits.labelled().collect())
    assert splits.labelled().count() == ratings.where("rating IS NOT NULL").count()
    for holdout, training in (
        (splits.test, splits.train),
        (splits.validation, splits.development),
    ):
        for key in ("user_id", "movie_id"):
            assert holdout.join(training, key, "left_anti").isEmpty()


def test_prefiltering_by_holdout_ids_does_not_change_splits(
    spark, odd_dir, monkeypatch, plans
):
    monkeypatch.setattr(splits_module, "MIN_HELD_TO_FILTER", 0)
    labelled = split_ratings(read_ratings(spark, odd_dir)).labelled().drop("rated_secs")
    assert sum("bit_or" in plan for plan in plans) == 2
    expected_sql = f"SELECT user_id, movie_id, rating, split FROM ({PREPARE_SPLITS})"
    assert_matches_sql(labelled, expected_sql, odd_dir)


def test_hash_holdout_samples_ten_percent_and_is_stable_under_appends(
    spark, larger_dir
):
    ratings = read_ratings(spark, larger_dir)
    flagged = hash_holdout(ratings).toPandas()
    pairs = flagged.drop_duplicates(["user_id", "movie_id", "held"])
    assert not pairs.duplicated(["user_id", "movie_id"]).any()
    hot_key_groups = [
        pairs[pairs[key] == flagged[key].mode()[0]] for key in ("user_id", "movie_id")
    ]
    for group in [
        pairs,
        *hot_key_groups,
        *(group for _, group in pairs.groupby("rating")),
    ]:
        assert abs(group.held.sum() - len(group) / 10) <= 2 + 1.5 * math.sqrt(
            len(group)
        )
    earlier = hash_holdout(ratings.where("rated_secs < 1500000000"))
    assert earlier.exceptAll(hash_holdout(ratings)).isEmpty()


def test_audit_detects_cold_start_rows_and_leaked_pairs(spark):
    rows = [
        (1, 1, 4.0, "train"),
        (1, 1, 2.0, "test"),
        (2, 1, 3.0, "test"),
        (2, 1, 5.0, "validation"),
    ]
    labelled = create_small_dataframe(
        spark, rows, "user_id long, movie_id long, rating double, split string"
    )
    assert_same_rows(
        audit_splits(labelled),
        [
            ("train", 1, 1, 1, 4.0, 0, 1),
            ("test", 2, 2, 1, 2.5, 1, 1),
            ("validation", 1, 1, 1, 5.0, 0, 1),
        ],
    )
